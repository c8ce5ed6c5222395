-- uses: known_payments
SELECT user_id, tx_date, segment, count(*) AS daily_tx_count,
       count(DISTINCT merchant_id) AS distinct_merchants,
       coalesce(sum(paid), 0)::DOUBLE AS daily_amount,
       list(tx_timestamp ORDER BY tx_timestamp)[25] AS reached_at
FROM known_payments
GROUP BY user_id, tx_date, segment
HAVING daily_tx_count >= 25
