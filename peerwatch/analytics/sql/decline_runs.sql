SELECT arg_min(tx_id, place) AS first_tx_id, user_id, min(tx_timestamp) AS run_start,
       max(tx_timestamp) AS run_end, count(*) AS declines,
       count(DISTINCT merchant_id) AS distinct_merchants,
       bool_or(next_status IS NOT DISTINCT FROM 'approved') AS then_approved
FROM (
    SELECT *, row_number() OVER in_time AS place, lead(status) OVER in_time AS next_status,
           row_number() OVER (PARTITION BY user_id, status ORDER BY tx_timestamp, tx_id) AS nth
    FROM (SELECT DISTINCT * FROM card_transactions)
    WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY tx_timestamp, tx_id)
)
WHERE status = 'declined'
GROUP BY user_id, place - nth
HAVING declines >= 3
