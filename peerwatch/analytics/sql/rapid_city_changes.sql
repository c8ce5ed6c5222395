SELECT tx_id, user_id, lag(tx_id) OVER in_time AS previous_tx_id,
       lag(city) OVER in_time AS from_city, city AS to_city,
       epoch_us(tx_timestamp - lag(tx_timestamp) OVER in_time) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM card_transactions) JOIN merchants USING (merchant_id)
WHERE channel = 'card_present' AND user_id IS NOT NULL AND tx_timestamp IS NOT NULL
  AND city IS NOT NULL
WINDOW in_time AS (PARTITION BY user_id ORDER BY tx_timestamp, tx_id)
QUALIFY from_city <> to_city AND tx_timestamp <= lag(tx_timestamp) OVER in_time + INTERVAL 1 HOUR
