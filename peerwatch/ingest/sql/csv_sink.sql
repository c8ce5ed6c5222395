SELECT tx_id,
       array_to_string([
           if(regexp_matches(field, '[",\r\n]'), '"' || replace(field, '"', '""') || '"',
              coalesce(field, ''))
           FOR field IN [
               tx_id, user_id, merchant_id, strftime(tx_timestamp, '%Y-%m-%d %H:%M:%S'),
               amount::VARCHAR, channel, status, device_id, injected_scenario
           ]
       ], ',') AS record
FROM card_transactions
