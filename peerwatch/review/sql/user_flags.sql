-- uses: user_risk_scores
SELECT user_id, COLUMNS('^flag_') FROM user_risk_scores
