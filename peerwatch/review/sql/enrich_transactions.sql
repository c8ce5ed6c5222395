-- uses: window_payments
SELECT tx_id, user_id, merchant_id, tx_timestamp, amount, channel, status, user_city, segment,
       risk_profile, category, merchant_city, merchant_size, tx_hour, is_night, is_out_of_home_city
FROM window_payments
