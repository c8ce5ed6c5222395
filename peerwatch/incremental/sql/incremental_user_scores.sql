-- uses: user_risk_scores, first_load_queue
SELECT user_id, s.tx_count, distinct_merchants, max_daily_tx_count, total_amount, s.risk_score,
       s.risk_level, earlier.risk_score AS previous_score
FROM user_risk_scores s
LEFT JOIN first_load_queue earlier ON object_type = 'user' AND object_id = user_id
