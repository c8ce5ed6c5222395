-- The percentile has at most four places; rounding to six sheds floating-point noise.
SELECT count(amount) AS n, quantile_cont(amount::DOUBLE, 0.99)::DECIMAL(38, 6)::DOUBLE AS amount_p99
FROM card_transactions
WHERE status = 'approved'
