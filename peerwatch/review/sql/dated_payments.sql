-- The payments of each scored window. `lag` is the days from a window's end to the latest date.
-- uses: known_payments, latest_payment
SELECT lag, known_payments.*
FROM known_payments, latest_payment, unnest([0, 7, 14, 21, 28, 35, 42, 49, 91]) AS lags(lag)
WHERE latest_date - tx_date BETWEEN lag AND lag + 90
