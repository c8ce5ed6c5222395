WITH filled_counts AS (
    SELECT 'card_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM card_users
    UNION ALL BY NAME
    SELECT 'merchants' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM merchants
    UNION ALL BY NAME
    SELECT 'card_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM card_transactions
    UNION ALL BY NAME
    SELECT 'injected_cases' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM injected_cases
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT filled_counts ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE filled
)
