-- uses: current_queue
SELECT *,
       EXISTS (
           FROM injected_cases c WHERE c.object_type = q.object_type AND c.object_id = q.object_id
       ) AS is_case
FROM current_queue q
