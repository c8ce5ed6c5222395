-- uses: duplicate_rows, missing_values
SELECT table_name AS "table", row_count AS "rows", count(*) AS "columns",
       (SELECT coalesce(sum(d.duplicate_rows), 0) FROM duplicate_rows d
        WHERE d.table_name = m.table_name)::BIGINT AS duplicate_rows,
       sum(null_count)::BIGINT AS missing_values_total
FROM missing_values m
GROUP BY table_name, row_count
