-- uses: merchant_risk_scores
SELECT merchant_id, COLUMNS('^flag_') FROM merchant_risk_scores
