-- uses: window_payments
SELECT merchant_id, recent_tx, earlier_tx,
       recent::DOUBLE AS recent_turnover, earlier::DOUBLE AS earlier_turnover,
       recent_night_share, earlier_night_share,
       if(earlier > 0, (recent / 21) / (earlier / 70), NULL) AS turnover_lift,
       if(sum(earlier) OVER rest > 0,
          (sum(recent) OVER rest / 21) / (sum(earlier) OVER rest / 70), NULL) AS category_lift
FROM (
    SELECT merchant_id, category,
           count(*) FILTER (days_ago < 21) AS recent_tx,
           count(*) FILTER (days_ago >= 21) AS earlier_tx,
           coalesce(sum(paid) FILTER (days_ago < 21), 0) AS recent,
           coalesce(sum(paid) FILTER (days_ago >= 21), 0) AS earlier,
           avg(is_night) FILTER (days_ago < 21) AS recent_night_share,
           avg(is_night) FILTER (days_ago >= 21) AS earlier_night_share
    FROM window_payments
    GROUP BY merchant_id, category
)
WINDOW rest AS (
    PARTITION BY category
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
