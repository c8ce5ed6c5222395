-- uses: user_risk_scores
SELECT user_id, risk_reasons FROM user_risk_scores
