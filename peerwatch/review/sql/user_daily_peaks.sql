-- uses: user_daily_activity
SELECT user_id, max(daily_tx_count) AS max_daily_tx_count, max(daily_amount) AS max_daily_amount
FROM user_daily_activity
GROUP BY ALL
