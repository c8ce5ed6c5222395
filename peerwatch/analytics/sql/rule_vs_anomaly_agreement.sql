-- uses: peer_anomaly_scores, current_queue
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY object_type ORDER BY anomaly_score DESC, object_id)
               AS anomaly_rank
    FROM current_queue JOIN peer_anomaly_scores USING (object_type, object_id)
)
SELECT object_type, count(*) AS entities,
       nullif(corr(by_rules, by_anomaly), 'NaN'::DOUBLE) AS rank_correlation,
       count(*) FILTER (risk_level <> 'low' AND anomaly_score >= 3.5) AS both_alert,
       count(*) FILTER (risk_level <> 'low' AND anomaly_score < 3.5) AS rules_only,
       count(*) FILTER (risk_level = 'low' AND anomaly_score >= 3.5) AS anomaly_only,
       count(*) FILTER (risk_level = 'low' AND anomaly_score < 3.5) AS no_alert,
       count(*) FILTER (rank <= 20 AND anomaly_rank <= 20) AS shared_in_20
FROM (
    SELECT *, avg(rank) OVER (PARTITION BY object_type, risk_score) AS by_rules,
           avg(anomaly_rank) OVER (PARTITION BY object_type, anomaly_score) AS by_anomaly
    FROM placed
)
GROUP BY object_type
