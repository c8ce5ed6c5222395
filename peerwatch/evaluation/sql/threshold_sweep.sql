-- uses: labelled_queue
SELECT object_type, threshold, flagged, found, found / flagged AS "precision",
       found / nullif(labels, 0) AS recall, 2 * found / (flagged + labels) AS f1,
       row_number() OVER (PARTITION BY object_type ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM (
    SELECT object_type, threshold, count(*) AS flagged, count(*) FILTER (is_case) AS found,
           (SELECT count(DISTINCT c.object_id) FROM injected_cases c
            WHERE c.object_type = cutoffs.object_type) AS labels
    FROM (SELECT DISTINCT object_type, risk_score AS threshold FROM labelled_queue) cutoffs
    JOIN labelled_queue USING (object_type)
    WHERE risk_score >= threshold
    GROUP BY cutoffs.object_type, threshold
)
