-- uses: merge_tx_corrections
WITH card_transactions AS (FROM merge_tx_corrections)
FROM ({{current_queue}})
