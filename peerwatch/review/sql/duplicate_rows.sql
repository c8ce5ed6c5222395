WITH copy_counts AS (
    SELECT 'card_users' AS table_name, count(*) AS copies FROM card_users t GROUP BY t
    UNION ALL SELECT 'merchants', count(*) FROM merchants t GROUP BY t
    UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions t GROUP BY t
    UNION ALL SELECT 'injected_cases', count(*) FROM injected_cases t GROUP BY t
)
SELECT table_name, copies, count(*) AS distinct_rows, sum(copies - 1)::BIGINT AS duplicate_rows
FROM copy_counts
GROUP BY ALL
