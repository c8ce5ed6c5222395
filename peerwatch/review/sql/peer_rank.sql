-- uses: merchant_risk_metrics, user_behavior_metrics
SELECT 'merchant' AS object_type, merchant_id AS object_id,
       unnest(['turnover_rank_in_category_city', 'turnover_rank_in_category']) AS ranking,
       unnest([turnover_rank_in_category_city, turnover_rank_in_category]) AS rank
FROM merchant_risk_metrics
UNION ALL
SELECT 'user', user_id, 'amount_rank_in_peer_group', amount_rank_in_peer_group
FROM user_behavior_metrics
