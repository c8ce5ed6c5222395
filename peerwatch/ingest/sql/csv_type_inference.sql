-- uses: parsed_lines
WITH cells AS (
    SELECT file_name, unnest(fields) AS text,
           unnest(['tx_id', 'user_id', 'merchant_id', 'tx_timestamp', 'amount', 'channel', 'status',
                   'device_id', 'injected_scenario']) AS column_name
    FROM parsed_lines
    WHERE kind = 'record'
),
typed AS (
    SELECT file_name, column_name, count(text) AS filled,
           CASE filled
               WHEN 0 THEN 'empty'
               WHEN count(*) FILTER (regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
               WHEN count(*) FILTER (
                   strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                   AND length(text) = 19
               ) THEN 'timestamp'
               ELSE 'string'
           END AS inferred_type
    FROM cells
    GROUP BY GROUPING SETS ((file_name, column_name), (column_name))
)
SELECT per_file.*, overall.inferred_type AS overall_type
FROM typed per_file JOIN typed overall USING (column_name)
WHERE per_file.file_name IS NOT NULL AND overall.file_name IS NULL
