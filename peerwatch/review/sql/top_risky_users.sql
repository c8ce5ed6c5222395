-- uses: user_risk_scores
SELECT *,
       row_number() OVER (ORDER BY risk_score DESC, total_amount_peer_ratio DESC, user_id) AS rank
FROM user_risk_scores
QUALIFY rank <= 20
