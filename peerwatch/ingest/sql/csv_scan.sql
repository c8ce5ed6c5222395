-- uses: parsed_lines
SELECT line_id, fields[1] AS tx_id, fields[2] AS user_id, fields[3] AS merchant_id, tx_timestamp,
       amount, fields[6] AS channel, fields[7] AS status, fields[8] AS device_id,
       fields[9] AS injected_scenario
FROM parsed_lines
WHERE kind = 'record'
