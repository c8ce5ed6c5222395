-- uses: score_backfill, latest_payment
SELECT object_type, object_id, min(as_of_date) AS first_flagged, max(as_of_date) AS last_flagged,
       count(*) AS runs_flagged, max(risk_score) AS peak_score,
       count(*) FILTER (days_since_flag > 7) AS reopenings,
       if(last_flagged = (FROM latest_payment), 'open', 'cleared') AS case_state
FROM (
    SELECT *,
           as_of_date - lag(as_of_date) OVER (
               PARTITION BY object_type, object_id ORDER BY as_of_date
           ) AS days_since_flag
    FROM score_backfill
    WHERE risk_level <> 'low'
)
GROUP BY object_type, object_id
