-- uses: dated_rule_results
SELECT object_type, object_id, metric, metric_value, component, flag,
       100 * weight * component AS points,
       row_number() OVER (
           PARTITION BY object_type, object_id ORDER BY round(points, 6) DESC, rule_no
       ) AS driver_rank
FROM dated_rule_results
WHERE lag = 0
