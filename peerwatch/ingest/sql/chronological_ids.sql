SELECT row_number() OVER (ORDER BY tx_timestamp NULLS LAST, tx_id) AS "position",
       printf('T%07d', "position") AS new_tx_id, tx_id, tx_timestamp
FROM card_transactions
