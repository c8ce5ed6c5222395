SELECT merchant_id, time_bucket(INTERVAL 6 HOUR, tx_timestamp) - to_hours(back) AS window_start,
       count(*) AS tx_count,
       count(*) FILTER (hour(tx_timestamp) <= 5) / count(*) AS night_tx_share,
       count(*) FILTER (status = 'declined') / count(*) AS declined_share
FROM card_transactions, unnest([0, 6, 12, 18]) AS steps(back)
WHERE merchant_id IS NOT NULL AND posted_at <= tx_timestamp + INTERVAL 24 HOUR
GROUP BY merchant_id, window_start
HAVING tx_count >= 10 AND (night_tx_share >= 0.25 OR declined_share >= 0.08)
