-- uses: merchant_risk_metrics, current_queue
SELECT metrics.*, flags[1] AS flag_high_turnover_vs_peer, flags[2] AS flag_high_avg_ticket_vs_peer,
       flags[3] AS flag_high_tx_count_vs_peer, flags[4] AS flag_high_night_share,
       flags[5] AS flag_high_declined_share, risk_score, risk_level, risk_reasons
FROM merchant_risk_metrics metrics
JOIN current_queue ON object_type = 'merchant' AND object_id = merchant_id
