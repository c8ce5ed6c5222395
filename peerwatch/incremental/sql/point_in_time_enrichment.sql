-- uses: user_history_merge
SELECT DISTINCT tx_id, user_id, version_no, v.city AS user_city, segment, risk_profile,
       m.city AS merchant_city, coalesce(v.city <> m.city, false)::BIGINT AS is_out_of_home_city
FROM card_transactions
JOIN merchants m USING (merchant_id)
JOIN user_history_merge v USING (user_id)
WHERE tx_timestamp >= coalesce(valid_from, '-infinity')
  AND tx_timestamp < coalesce(valid_to, 'infinity')
