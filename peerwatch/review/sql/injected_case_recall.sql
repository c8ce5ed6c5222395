-- uses: injected_case_ranks
SELECT object_type, top_n::BIGINT AS top_n,
       count(object_id) AS injected_cases_total,
       count(*) FILTER (rank <= top_n) AS injected_cases_found,
       round_even(injected_cases_found * 1e4 / nullif(injected_cases_total, 0), 0) / 1e4
           AS recall_at_n,
       coalesce(string_agg(object_id, ', ' ORDER BY object_id) FILTER (rank <= top_n), '')
           AS found_object_ids
FROM (FROM unnest(['merchant', 'user']) AS types(object_type), unnest([5, 10, 20]) AS tops(top_n))
LEFT JOIN (SELECT DISTINCT object_type, object_id FROM injected_cases) USING (object_type)
LEFT JOIN injected_case_ranks USING (object_type, object_id)
GROUP BY object_type, top_n
