WITH states AS (
    SELECT user_id, NULL::TIMESTAMP AS valid_from, city, segment, risk_profile FROM card_users
    UNION
    SELECT user_id, effective_at, city, segment, risk_profile
    FROM user_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, effective_at)
),
changes AS (
    SELECT *
    FROM states
    QUALIFY [city, segment, risk_profile] IS DISTINCT FROM lag([city, segment, risk_profile])
        OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT user_id, row_number() OVER in_time AS version_no, valid_from,
       lead(valid_from) OVER in_time AS valid_to, city, segment, risk_profile
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
