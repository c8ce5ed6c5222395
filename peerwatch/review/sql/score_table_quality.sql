-- uses: merchant_risk_scores, user_risk_scores
SELECT "table", "rows", len(filled) AS "columns", duplicate_rows,
       ("rows" * len(filled) - list_sum(filled))::BIGINT AS missing_values_total
FROM (
    SELECT 'merchant_scores' AS "table", count(*) AS "rows",
           count(*) - count(DISTINCT t) AS duplicate_rows, [UNPACK(count(COLUMNS(*)))] AS filled
    FROM merchant_risk_scores t
    UNION ALL
    SELECT 'user_scores', count(*), count(*) - count(DISTINCT t), [UNPACK(count(COLUMNS(*)))]
    FROM user_risk_scores t
)
