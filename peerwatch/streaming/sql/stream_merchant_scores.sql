-- uses: merchant_risk_metrics, current_queue
SELECT merchant_id, m.tx_count, turnover, unique_users, risk_score, risk_level, risk_reasons, rank
FROM merchant_risk_metrics m
JOIN current_queue ON object_type = 'merchant' AND object_id = merchant_id
