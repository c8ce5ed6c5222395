-- uses: window_payments
WITH visits AS (
    SELECT DISTINCT merchant_id, user_id, tx_date AS visited,
           min(tx_date) OVER (PARTITION BY merchant_id, user_id) AS first_visit
    FROM window_payments
)
SELECT merchant_id, tx_date,
       count(*) FILTER (visited = tx_date) AS daily_users,
       count(*) FILTER (first_visit = tx_date) AS new_users,
       count(DISTINCT user_id) AS users_7d
FROM (SELECT DISTINCT merchant_id, tx_date FROM window_payments) JOIN visits USING (merchant_id)
WHERE visited BETWEEN tx_date - 6 AND tx_date
GROUP BY merchant_id, tx_date
