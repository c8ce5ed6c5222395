-- uses: labelled_queue
SELECT object_type, object_id, rank, risk_score, risk_level, risk_reasons
FROM labelled_queue
WHERE is_case
