-- uses: window_payments, merchant_risk_scores, user_risk_scores
SELECT user_id, u.risk_score AS user_score,
       count(*) FILTER (m.risk_level = 'high') AS exposed_tx,
       count(DISTINCT merchant_id) FILTER (m.risk_level = 'high') AS exposed_merchants,
       coalesce(sum(paid) FILTER (m.risk_level = 'high'), 0)::DOUBLE AS exposed_amount,
       exposed_tx / count(*) AS exposed_share, avg(m.risk_score) AS mean_merchant_score
FROM window_payments
JOIN merchant_risk_scores m USING (merchant_id)
JOIN user_risk_scores u USING (user_id)
GROUP BY user_id, user_score
