-- uses: user_behavior_metrics, current_queue
SELECT metrics.*, flags[1] AS flag_high_amount_vs_peer, flags[2] AS flag_high_tx_count_vs_peer,
       flags[3] AS flag_burst_activity, flags[4] AS flag_high_night_share,
       flags[5] AS flag_many_merchants, flags[6] AS flag_high_declined_share,
       risk_score, risk_level, risk_reasons
FROM user_behavior_metrics metrics
JOIN current_queue ON object_type = 'user' AND object_id = user_id
