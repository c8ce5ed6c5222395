-- uses: merchant_risk_metrics, user_behavior_metrics
WITH signals AS (
    SELECT 'merchant' AS object_type, merchant_id AS object_id, category AS kind, city,
           unnest([1, 2, 3]) AS signal, unnest([tx_count, turnover, night_tx_share]) AS value
    FROM merchant_risk_metrics
    UNION ALL
    SELECT 'user', user_id, segment, city,
           unnest([1, 2, 3]), unnest([tx_count, total_amount, night_tx_share])
    FROM user_behavior_metrics
),
centred AS (
    SELECT *, value - median(value) OVER (PARTITION BY object_type, kind, city, signal) AS distance
    FROM signals
),
scaled AS (
    SELECT *, median(abs(distance)) OVER (PARTITION BY object_type, kind, city, signal) AS spread,
           if(spread = 0, 0, distance / (1.4826 * spread)) AS z
    FROM centred
)
SELECT object_type, object_id, max(z) FILTER (signal = 1) AS count_z,
       max(z) FILTER (signal = 2) AS amount_z, max(z) FILTER (signal = 3) AS night_z,
       round(greatest(max(z), 0), 4) AS anomaly_score
FROM scaled
GROUP BY object_type, object_id
