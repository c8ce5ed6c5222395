-- The payments that a review saw on each date with postings. `lag` tells these runs apart.
-- uses: known_payments, latest_payment
SELECT latest_date - run_date AS lag, known_payments.*
FROM known_payments, latest_payment,
     (SELECT DISTINCT posted_at::DATE AS run_date FROM card_transactions)
WHERE run_date - tx_date BETWEEN 0 AND 90 AND posted_at::DATE <= run_date
