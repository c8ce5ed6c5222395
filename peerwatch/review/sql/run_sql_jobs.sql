-- uses: window_payments
SELECT unnest(['merchant_risk_metrics_sql', 'user_behavior_metrics_sql']) AS output_name,
       unnest([count(DISTINCT merchant_id), count(DISTINCT user_id)]) AS row_count,
       unnest([20, 21])::BIGINT AS column_count,
       count(*) AS tx_count_total, coalesce(sum(paid), 0)::DOUBLE AS amount_total
FROM window_payments
