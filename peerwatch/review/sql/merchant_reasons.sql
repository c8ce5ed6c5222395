-- uses: merchant_risk_scores
SELECT merchant_id, risk_reasons FROM merchant_risk_scores
