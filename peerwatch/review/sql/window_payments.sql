-- uses: known_payments, latest_payment
SELECT known_payments.*, latest_date - tx_date AS days_ago
FROM known_payments, latest_payment
WHERE days_ago <= 90
