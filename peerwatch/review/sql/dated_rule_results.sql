-- One row per window, entity and rule.
-- uses: dated_merchant_metrics, dated_user_metrics, scoring_rules
WITH metrics AS (
    SELECT lag, 'merchant' AS object_type, merchant_id AS object_id, tx_count,
           COLUMNS('_(ratio|share)$')
    FROM dated_merchant_metrics
    UNION ALL BY NAME
    SELECT lag, 'user' AS object_type, user_id AS object_id, tx_count,
           COLUMNS('_(ratio|share)$|max_daily_tx_count|distinct_merchants')::DOUBLE
    FROM dated_user_metrics
)
SELECT *, greatest(0, least(1, (metric_value - baseline) / span)) AS component,
       (metric_value >= threshold)::BIGINT AS flag
FROM (
    UNPIVOT metrics ON COLUMNS(* EXCLUDE (lag, object_type, object_id, tx_count))
    INTO NAME metric VALUE metric_value
)
JOIN scoring_rules USING (object_type, metric)
