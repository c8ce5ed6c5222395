-- uses: window_payments
SELECT user_id, tx_date, count(*) AS daily_tx_count, coalesce(sum(paid), 0)::DOUBLE AS daily_amount
FROM window_payments
GROUP BY ALL
