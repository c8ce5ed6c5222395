-- uses: merchant_risk_metrics, user_behavior_metrics
SELECT 'merchant' AS object_type, merchant_id AS object_id,
       unnest(['turnover', 'tx_count', 'avg_ticket']) AS measure,
       unnest([turnover, tx_count, avg_ticket]) AS own_value,
       unnest([peer_avg_turnover, peer_avg_tx_count, peer_avg_ticket]) AS peer_mean,
       unnest([turnover_peer_ratio, tx_count_peer_ratio, avg_ticket_peer_ratio]) AS peer_ratio
FROM merchant_risk_metrics
UNION ALL
SELECT 'user', user_id,
       unnest(['total_amount', 'tx_count', 'avg_ticket']),
       unnest([total_amount, tx_count, avg_ticket]),
       unnest([peer_avg_total_amount, peer_avg_tx_count, peer_avg_ticket]),
       unnest([total_amount_peer_ratio, tx_count_peer_ratio, avg_ticket_peer_ratio])
FROM user_behavior_metrics
