-- uses: amount_quantile
SELECT tx_id, merchant_id, amount, amount_p99 AS upper_bound
FROM card_transactions, amount_quantile
WHERE status = 'approved' AND amount <= amount_p99::DECIMAL(38, 6)
