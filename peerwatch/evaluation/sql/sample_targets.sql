(SELECT 'merchant' AS object_type, merchant_id AS object_id, 'merchant_spike' AS scenario
 FROM merchants ORDER BY md5('42:' || merchant_id), merchant_id LIMIT 6)
UNION ALL
(SELECT 'user', user_id, 'user_burst'
 FROM card_users ORDER BY md5('42:' || user_id), user_id LIMIT 12)
