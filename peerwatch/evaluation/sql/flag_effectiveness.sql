-- uses: labelled_queue, scoring_rules
SELECT object_type, flag_name AS flag,
       count(*) FILTER (flags[rule_no] = 1) AS raised,
       count(*) FILTER (flags[rule_no] = 1 AND is_case) AS raised_cases,
       count(*) FILTER (flags[rule_no] = 1 AND is_case AND list_sum(flags) = 1) AS sole_cases,
       raised_cases / nullif(raised, 0) AS "precision",
       raised_cases / nullif(count(*) FILTER (is_case), 0) AS recall,
       "precision" / nullif(avg(is_case::INT), 0) AS lift
FROM scoring_rules LEFT JOIN labelled_queue USING (object_type)
GROUP BY object_type, flag_name
