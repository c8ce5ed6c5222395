SELECT tx_id, copies,
       concat_ws(',',
           if(copies > 1, 'repeated', NULL),
           if(tx_timestamp IS NULL, 'missing_timestamp', NULL),
           if(amount IS NULL, 'missing_amount', NULL),
           if(u.user_id IS NULL, 'unknown_user', NULL),
           if(m.merchant_id IS NULL, 'unknown_merchant', NULL),
           if(status IN ('approved', 'declined'), NULL, 'other_status'),
           if(tx_timestamp::DATE < signup_date, 'before_signup', NULL),
           if(tx_timestamp::DATE < registration_date, 'before_registration', NULL)
       ) AS problems
FROM (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL) t
LEFT JOIN card_users u ON u.user_id = t.user_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE problems <> ''
