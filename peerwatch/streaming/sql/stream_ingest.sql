SELECT DISTINCT *,
       CASE WHEN tx_timestamp IS NULL THEN 'undated'
            WHEN posted_at > tx_timestamp + INTERVAL 24 HOUR THEN 'late'
            ELSE 'on_time' END AS arrival,
       tx_timestamp::DATE AS tx_date
FROM card_transactions
