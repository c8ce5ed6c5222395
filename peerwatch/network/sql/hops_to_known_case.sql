-- uses: device_links
WITH RECURSIVE found(user_id, hops, nearest_case) USING KEY (user_id) AS (
    SELECT DISTINCT object_id, 0::BIGINT, object_id FROM injected_cases WHERE object_type = 'user'
    UNION ALL
    SELECT linked_user, min(hops) + 1, min(nearest_case)
    FROM found JOIN device_links USING (user_id)
    WHERE linked_user NOT IN (SELECT user_id FROM recurring.found)
    GROUP BY linked_user
)
SELECT * FROM found
