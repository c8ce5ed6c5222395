-- uses: dated_queues, current_queue
SELECT object_type, coalesce(earlier.risk_level, 'inactive') AS from_level,
       coalesce(later.risk_level, 'inactive') AS to_level, count(*) AS entities,
       entities / sum(entities) OVER (PARTITION BY object_type, earlier.risk_level) AS share,
       avg(earlier.risk_score) AS mean_score_before, avg(later.risk_score) AS mean_score_after
FROM (FROM dated_queues WHERE lag = 91) earlier
FULL JOIN current_queue later USING (object_type, object_id)
GROUP BY object_type, earlier.risk_level, later.risk_level
