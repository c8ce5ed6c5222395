-- uses: device_links
WITH RECURSIVE reach AS (
    SELECT DISTINCT user_id, user_id AS origin FROM device_links
    UNION
    SELECT linked_user, origin
    FROM reach JOIN device_links USING (user_id)
    WHERE origin < linked_user
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT device_id) AS ring_devices,
           count(DISTINCT object_id) AS ring_cases
    FROM members
    JOIN device_links USING (user_id)
    LEFT JOIN injected_cases ON object_type = 'user' AND object_id = user_id
    GROUP BY ring_id
)
SELECT user_id, rings.* FROM members JOIN rings USING (ring_id)
