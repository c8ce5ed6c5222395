-- uses: current_queue, corrected_queue
SELECT object_type, object_id, b.risk_score AS score_before, a.risk_score AS score_after,
       b.risk_level AS level_before, a.risk_level AS level_after,
       b.rank AS rank_before, a.rank AS rank_after
FROM current_queue b FULL JOIN corrected_queue a USING (object_type, object_id)
WHERE b.risk_score IS DISTINCT FROM a.risk_score
