SELECT merchant_id, tx_timestamp::DATE AS tx_date, count(*) AS tx_count,
       count(*) FILTER (hour(tx_timestamp) <= 5) AS night_count,
       count(*) FILTER (status = 'declined') AS declined_count,
       coalesce(sum(amount) FILTER (status = 'approved'), 0)::DOUBLE AS turnover,
       count(DISTINCT user_id) AS unique_users, max(posted_at) AS last_posted_at
FROM card_transactions
WHERE merchant_id IS NOT NULL AND tx_timestamp IS NOT NULL
GROUP BY ALL
