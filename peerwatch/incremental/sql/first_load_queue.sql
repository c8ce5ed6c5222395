-- uses: first_load
WITH card_transactions AS (FROM first_load)
FROM ({{current_queue}})
