SELECT device_id, count(*) AS user_count,
       list(user_id ORDER BY since, user_id)[1] AS first_user_id,
       list(user_id ORDER BY since, user_id)[2] AS second_user_id,
       list(since ORDER BY since)[2] AS shared_since, max(latest) AS last_seen
FROM (
    SELECT device_id, user_id, min(tx_timestamp) AS since, max(tx_timestamp) AS latest
    FROM card_transactions
    WHERE device_id NOT IN ('', 'unknown') AND user_id IS NOT NULL AND tx_timestamp IS NOT NULL
    GROUP BY ALL
)
GROUP BY device_id
HAVING user_count >= 2
