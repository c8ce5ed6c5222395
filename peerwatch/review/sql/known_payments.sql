-- Every dated payment between a known user and a known merchant.
SELECT t.*, t.tx_timestamp::DATE AS tx_date,
       u.city AS user_city, u.segment, u.risk_profile,
       m.category, m.city AS merchant_city, m.merchant_size,
       hour(t.tx_timestamp) AS tx_hour,
       (tx_hour <= 5)::BIGINT AS is_night,
       coalesce(u.city <> m.city, false)::BIGINT AS is_out_of_home_city,
       (t.status IS NOT DISTINCT FROM 'declined')::BIGINT AS is_declined,
       if(t.status = 'approved', t.amount, NULL) AS paid
FROM card_transactions t, card_users u, merchants m
WHERE t.user_id = u.user_id AND t.merchant_id = m.merchant_id AND t.tx_timestamp IS NOT NULL
