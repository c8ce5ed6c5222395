-- uses: current_queue
WITH bins AS (
    SELECT object_type, bin, bin * ((hi - lo) / 30) + lo AS bin_lower,
           if(bin = 29, hi, (bin + 1) * ((hi - lo) / 30) + lo) AS bin_upper
    FROM range(30) AS numbers(bin), (
        SELECT object_type, if(min(risk_score) = max(risk_score), 0.5, 0) AS margin,
               min(risk_score) - margin AS lo, max(risk_score) + margin AS hi
        FROM current_queue
        GROUP BY object_type
    )
)
SELECT bins.*,
       count(*) FILTER (risk_score >= bin_lower AND (risk_score < bin_upper OR bin = 29)) AS n
FROM bins JOIN current_queue USING (object_type)
GROUP BY ALL
