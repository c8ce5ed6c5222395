-- uses: data_quality_summary, top_risky_merchants, top_risky_users
SELECT 'quality' AS section,
       list_position(['card_users', 'merchants', 'card_transactions', 'injected_cases'], "table")
           ::BIGINT AS position,
       format('- `{}`: {} rows, {} columns, {} duplicate rows, {} missing values.',
              "table", "rows", "columns", duplicate_rows, missing_values_total) AS line
FROM data_quality_summary
UNION ALL
SELECT 'merchants', rank,
       format('- `{}` | score={:.1f} | category={} | city={} | reasons: {}.',
              merchant_id, risk_score, ifnull(category, 'nan'), ifnull(city, 'nan'), risk_reasons)
FROM top_risky_merchants
WHERE rank <= 5
UNION ALL
SELECT 'users', rank,
       format('- `{}` | score={:.1f} | segment={} | city={} | reasons: {}.',
              user_id, risk_score, ifnull(segment, 'nan'), ifnull(city, 'nan'), risk_reasons)
FROM top_risky_users
WHERE rank <= 5
