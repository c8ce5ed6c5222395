-- uses: review_digest, top_merchants_labelled, daily_turnover, amount_histogram, score_histogram
-- uses: injected_case_recall
SELECT output_name, row_count, round(coalesce(total, 0), 2) AS control_total
FROM (
    SELECT 'merchant_risk_metrics' AS output_name, count(*) AS row_count, fsum(turnover) AS total
    FROM merchant_risk_metrics
    UNION ALL SELECT 'user_behavior_metrics', count(*), fsum(total_amount)
              FROM user_behavior_metrics
    UNION ALL SELECT 'merchant_risk_scores', count(*), fsum(risk_score) FROM merchant_risk_scores
    UNION ALL SELECT 'user_risk_scores', count(*), fsum(risk_score) FROM user_risk_scores
    UNION ALL SELECT 'top_risky_merchants', count(*), fsum(risk_score) FROM top_risky_merchants
    UNION ALL SELECT 'top_risky_users', count(*), fsum(risk_score) FROM top_risky_users
    UNION ALL SELECT 'top_merchants_labelled', count(*), fsum(risk_score)
              FROM top_merchants_labelled
    UNION ALL SELECT 'data_quality_summary', count(*), fsum("rows") FROM data_quality_summary
    UNION ALL SELECT 'daily_turnover', count(*), fsum(amount) FROM daily_turnover
    UNION ALL SELECT 'amount_histogram', count(*), fsum(n) FROM amount_histogram
    UNION ALL SELECT 'score_histogram', count(*), fsum(n) FROM score_histogram
    UNION ALL SELECT 'review_digest', count(*), fsum(position) FROM review_digest
    UNION ALL SELECT 'injected_case_ranks', count(*), fsum(rank) FROM injected_case_ranks
    UNION ALL SELECT 'injected_case_recall', count(*), fsum(injected_cases_found)
              FROM injected_case_recall
)
