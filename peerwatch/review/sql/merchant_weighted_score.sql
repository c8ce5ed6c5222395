-- uses: merchant_risk_scores
SELECT merchant_id, turnover_peer_ratio, avg_ticket_peer_ratio, tx_count_peer_ratio,
       night_tx_share, declined_share, risk_score
FROM merchant_risk_scores
