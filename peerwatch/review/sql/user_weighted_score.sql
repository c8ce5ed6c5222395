-- uses: user_risk_scores
SELECT user_id, total_amount_peer_ratio, tx_count_peer_ratio, max_daily_tx_count, night_tx_share,
       distinct_merchants, declined_share, risk_score
FROM user_risk_scores
