-- uses: labelled_queue
WITH per_case AS (
    SELECT object_type, c.rank,
           avg((sign(c.risk_score - other.risk_score) + 1) / 2) FILTER (NOT other.is_case) AS wins,
           count(*) FILTER (other.is_case AND other.rank <= c.rank) AS seen,
           count(*) FILTER (other.is_case) AS all_cases
    FROM labelled_queue c JOIN labelled_queue other USING (object_type)
    WHERE c.is_case
    GROUP BY object_type, c.rank
)
SELECT object_type, count(*) AS entities, count(seen) AS cases, avg(wins) AS roc_auc,
       avg(seen / rank) AS average_precision,
       min(rank) FILTER (seen >= all_cases / 2) AS depth_for_half,
       min(rank) FILTER (seen = all_cases) AS depth_for_all
FROM labelled_queue LEFT JOIN per_case USING (object_type, rank)
GROUP BY object_type
