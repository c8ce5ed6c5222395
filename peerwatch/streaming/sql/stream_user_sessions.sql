WITH marked AS (
    SELECT *,
           tx_timestamp > lag(tx_timestamp) OVER (PARTITION BY user_id ORDER BY tx_timestamp)
               + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM card_transactions)
    WHERE user_id IS NOT NULL AND posted_at <= tx_timestamp + INTERVAL 24 HOUR
)
SELECT user_id, min(tx_timestamp) AS session_start, max(tx_timestamp) AS session_end,
       count(*) AS tx_count, count(*) FILTER (status = 'declined') AS declined_count,
       coalesce(sum(amount) FILTER (status = 'approved'), 0)::DOUBLE AS amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY tx_timestamp) AS number
    FROM marked
)
GROUP BY user_id, number
