-- uses: dated_rule_results, labelled_queue
WITH variants AS (
    SELECT concat(a, b, c, d, e) AS weights
    FROM range(5) r1(a), range(5) r2(b), range(5) r3(c), range(5) r4(d), range(5) r5(e)
    WHERE a + b + c + d + e = 4
),
rescored AS (
    SELECT weights, is_case,
           round_even(sum(weights[rule_no]::INT / 4 * component ORDER BY rule_no) * 100 * 10, 0)
               / 10 AS score,
           row_number() OVER (PARTITION BY weights ORDER BY score DESC, peer_ratio DESC, object_id)
               AS place
    FROM variants, dated_rule_results JOIN labelled_queue USING (object_type, object_id)
    WHERE lag = 0 AND object_type = 'merchant'
    GROUP BY weights, object_id, peer_ratio, is_case
)
SELECT weights, count(*) FILTER (score >= 65) AS high_merchants,
       count(*) FILTER (is_case AND place <= 20) AS found_in_20,
       avg(place) FILTER (is_case) AS mean_case_rank,
       row_number() OVER (ORDER BY mean_case_rank, weights) = 1 AND mean_case_rank IS NOT NULL
           AS is_best
FROM variants LEFT JOIN rescored USING (weights)
GROUP BY weights
