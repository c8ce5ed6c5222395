-- uses: merchant_risk_scores
SELECT *,
       row_number() OVER (ORDER BY risk_score DESC, turnover_peer_ratio DESC, merchant_id) AS rank
FROM merchant_risk_scores
QUALIFY rank <= 20
