WITH uses AS (
    SELECT DISTINCT device_id, user_id FROM card_transactions WHERE device_id NOT IN ('', 'unknown')
)
SELECT device_id, one.user_id, other.user_id AS linked_user
FROM uses one JOIN uses other USING (device_id)
WHERE one.user_id <> other.user_id
