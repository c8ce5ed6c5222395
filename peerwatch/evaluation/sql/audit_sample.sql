-- uses: current_queue
SELECT *, stratum_size / count(*) OVER (PARTITION BY object_type, risk_level) AS weight
FROM (
    SELECT object_type, object_id, risk_level, risk_score, count(*) OVER stratum AS stratum_size
    FROM current_queue
    WINDOW stratum AS (PARTITION BY object_type, risk_level)
    QUALIFY row_number() OVER (stratum ORDER BY md5('42:' || object_id), object_id)
        <= ceil(stratum_size
                / CASE risk_level WHEN 'high' THEN 1 WHEN 'medium' THEN 10 ELSE 100 END)
)
