-- uses: merchant_profile
WITH sized AS (
    SELECT profile.*, merchant_size FROM merchant_profile profile JOIN merchants USING (merchant_id)
),
pairs AS (
    SELECT own.merchant_id, own.turnover,
           if(other.merchant_id <> own.merchant_id, other.turnover::DECIMAL(28, 3), NULL) AS theirs,
           CASE WHEN own.category IS DISTINCT FROM other.category THEN 1
                WHEN own.city IS DISTINCT FROM other.city THEN 2
                WHEN own.merchant_size IS DISTINCT FROM other.merchant_size THEN 3
                ELSE 4 END AS closeness
    FROM sized own, sized other
)
SELECT merchant_id, turnover,
       ['all', 'category', 'category_city', 'category_city_size'][needed] AS peer_group_level,
       count(theirs) AS peer_group_size, avg(theirs) AS peer_avg_turnover,
       median(theirs::DOUBLE) AS peer_median_turnover,
       coalesce(turnover / nullif(peer_avg_turnover, 0), 0) AS mean_ratio,
       coalesce(turnover / nullif(peer_median_turnover, 0), 0) AS median_ratio
FROM pairs JOIN range(1, 5) AS levels(needed) ON closeness >= needed
GROUP BY merchant_id, turnover, needed
HAVING peer_group_size >= 3 OR needed = 1
QUALIFY needed = max(needed) OVER (PARTITION BY merchant_id)
