SELECT DISTINCT if(injected_scenario = 'user_burst', 'user', 'merchant') AS object_type,
       if(injected_scenario = 'user_burst', user_id, merchant_id) AS object_id,
       injected_scenario AS scenario
FROM card_transactions
WHERE injected_scenario IN ('merchant_spike', 'user_burst') AND object_id IS NOT NULL
