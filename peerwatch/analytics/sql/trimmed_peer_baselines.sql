-- uses: merchant_profile
WITH RECURSIVE passes AS (
    SELECT merchant_id, category, city, turnover::DECIMAL(28, 2) AS own, 0::BIGINT AS pass,
           false AS removed, true AS group_changed
    FROM merchant_profile
    UNION ALL
    SELECT * EXCLUDE (peers, rest), bool_or(removed) OVER (PARTITION BY category, city)
    FROM (
        SELECT *, peers >= 3 AND rest > 0 AND own * peers >= 3 * rest AS removed
        FROM (
            SELECT merchant_id, category, city, own, pass + 1 AS pass,
                   count(*) OVER members - 1 AS peers, sum(own) OVER members - own AS rest
            FROM passes
            WHERE group_changed AND NOT removed
            WINDOW members AS (PARTITION BY category, city)
        )
    )
)
SELECT merchant_id, own::DOUBLE AS turnover, if(removed, pass, NULL) AS removed_in_round,
       avg(own) FILTER (NOT removed) OVER (
           PARTITION BY category, city
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
       ) AS baseline_turnover,
       coalesce(turnover / nullif(baseline_turnover, 0), 0) AS baseline_ratio
FROM passes
WHERE removed OR NOT group_changed
