-- A line is well formed if its fields, each followed by a comma, put it together again.
WITH split AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text,
           regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM tx_csv_lines
),
unquoted AS (
    SELECT *, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS texts
    FROM split
),
classified AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN text = '' THEN 'empty'
                WHEN len(raw) <> 9 OR array_to_string(raw, ',') <> text THEN 'malformed'
                WHEN texts[1] = 'tx_id' THEN 'header'
                ELSE 'record' END AS kind,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
            FOR field IN texts] AS fields
    FROM unquoted
)
SELECT *,
       if(strftime(try_cast(fields[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[4]
              AND length(fields[4]) = 19,
          try_cast(fields[4] AS TIMESTAMP), NULL) AS tx_timestamp,
       if(regexp_full_match(fields[5], '-?\d{1,16}(\.\d\d?)?'),
          try_cast(fields[5] AS DECIMAL(18, 2)), NULL) AS amount
FROM classified
