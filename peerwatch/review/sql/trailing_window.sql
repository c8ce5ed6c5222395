-- uses: latest_payment
SELECT *
FROM card_transactions
WHERE tx_timestamp::DATE >= (SELECT latest_date - 90 FROM latest_payment)
