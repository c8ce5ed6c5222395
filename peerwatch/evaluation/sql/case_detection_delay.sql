-- uses: dated_queues, latest_payment
-- reads replayed_payments as dated_payments
WITH episodes AS (
    SELECT DISTINCT object_type, object_id, tx_id, posted_at::DATE AS posted_date,
           if(status = 'approved', amount, NULL) AS paid,
           min(posted_at::DATE) OVER (PARTITION BY object_type, object_id) AS onset_date
    FROM injected_cases, card_transactions
    WHERE object_type = 'merchant' AND object_id = merchant_id AND injected_scenario = 'merchant_spike'
       OR object_type = 'user' AND object_id = user_id AND injected_scenario = 'user_burst'
), detections AS (
    SELECT object_type, object_id, min(latest_date - lag::INT) AS detected_date,
           arg_max(risk_score, lag) AS detected_score
    FROM dated_queues
    JOIN (SELECT DISTINCT object_type, object_id, onset_date FROM episodes) USING (object_type, object_id),
         latest_payment
    WHERE risk_level <> 'low' AND latest_date - lag::INT >= onset_date
    GROUP BY ALL
)
SELECT object_type, object_id, onset_date, detected_date, detected_score,
       detected_date - onset_date AS delay_days,
       coalesce(sum(paid), 0)::DOUBLE AS episode_amount,
       coalesce(sum(paid) FILTER (coalesce(posted_date <= detected_date, true)), 0)::DOUBLE AS missed_amount
FROM episodes LEFT JOIN detections USING (object_type, object_id)
GROUP BY object_type, object_id, onset_date, detected_date, detected_score
