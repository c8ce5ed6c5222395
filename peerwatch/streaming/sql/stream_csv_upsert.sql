-- uses: csv_scan
SELECT csv_scan.* EXCLUDE (line_id), line_id, file_name, count(*) OVER same_id AS deliveries
FROM csv_scan JOIN tx_csv_lines USING (line_id)
WHERE tx_id IS NOT NULL
WINDOW same_id AS (PARTITION BY tx_id)
QUALIFY line_id = max(line_id) OVER same_id
