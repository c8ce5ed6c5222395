-- An isotonic fit is the greatest, over all starts, of the least pooled share over all ends.
-- uses: labelled_queue
WITH steps AS (
    SELECT object_type, risk_score, count(*) AS entities, count(*) FILTER (is_case) AS cases,
           sum(entities) OVER upward AS entities_so_far, sum(cases) OVER upward AS cases_so_far
    FROM labelled_queue
    GROUP BY object_type, risk_score
    WINDOW upward AS (PARTITION BY object_type ORDER BY risk_score)
),
pools AS (
    SELECT top.*,
           min((top.cases_so_far - bottom.cases_so_far + bottom.cases)
               / (top.entities_so_far - bottom.entities_so_far + bottom.entities))
               OVER (PARTITION BY object_type, bottom.risk_score ORDER BY top.risk_score DESC)
               AS least_share
    FROM steps bottom JOIN steps top USING (object_type)
    WHERE bottom.risk_score <= top.risk_score
)
SELECT object_type, risk_score, entities, cases, max(least_share) AS probability
FROM pools
GROUP BY ALL
