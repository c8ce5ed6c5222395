SELECT tx_timestamp::DATE AS tx_date, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM card_transactions
WHERE status = 'approved' AND tx_timestamp IS NOT NULL
GROUP BY ALL
