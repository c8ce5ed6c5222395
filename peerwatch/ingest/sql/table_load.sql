SELECT 'card_users' AS table_name, count(*) AS row_count FROM card_users
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
UNION ALL SELECT 'injected_cases', count(*) FROM injected_cases
