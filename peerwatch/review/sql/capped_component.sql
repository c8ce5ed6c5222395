-- uses: dated_rule_results
SELECT object_type, object_id, metric, component
FROM dated_rule_results
WHERE lag = 0 AND baseline = 0
