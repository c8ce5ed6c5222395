SELECT max(tx_timestamp)::DATE AS latest_date FROM card_transactions
