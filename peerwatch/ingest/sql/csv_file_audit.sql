-- uses: parsed_lines
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (is_record) AS records,
       count(*) FILTER (bad_timestamp) AS bad_timestamps,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (is_record AND fields[1] IS NULL) AS missing_ids,
       records - missing_ids - count(DISTINCT fields[1]) FILTER (is_record) AS repeated_ids,
       min(line_no) FILTER (kind = 'malformed' OR bad_timestamp OR bad_amount) AS first_bad_line
FROM (
    SELECT *, kind = 'record' AS is_record,
           is_record AND fields[4] IS NOT NULL AND tx_timestamp IS NULL AS bad_timestamp,
           is_record AND fields[5] IS NOT NULL AND amount IS NULL AS bad_amount
    FROM parsed_lines
)
GROUP BY file_name
