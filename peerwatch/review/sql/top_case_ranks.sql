-- uses: injected_case_ranks
SELECT * FROM injected_case_ranks ORDER BY object_type, rank LIMIT 20
