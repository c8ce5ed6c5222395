WITH settled AS (
    SELECT DISTINCT tx_id, user_id, merchant_id, tx_timestamp, amount
    FROM card_transactions
    WHERE status = 'approved' AND user_id IS NOT NULL AND merchant_id IS NOT NULL
      AND tx_timestamp IS NOT NULL
),
paired AS (
    SELECT r.*, p.tx_id AS purchase_tx_id, p.amount AS purchase_amount,
           r.tx_timestamp::DATE - p.tx_timestamp::DATE AS days_after
    FROM settled r
    LEFT JOIN settled p
        ON p.user_id = r.user_id AND p.merchant_id = r.merchant_id
       AND p.amount >= -r.amount AND p.tx_timestamp <= r.tx_timestamp
    WHERE r.amount < 0
    QUALIFY row_number() OVER (
        PARTITION BY r.tx_id ORDER BY p.amount <> -r.amount, p.tx_timestamp DESC, p.tx_id
    ) = 1
)
SELECT tx_id, user_id, merchant_id, -amount AS refund_amount, purchase_tx_id, purchase_amount,
       days_after,
       (purchase_amount + sum(amount) OVER (PARTITION BY purchase_tx_id ORDER BY tx_timestamp, tx_id))
           ::DECIMAL(28, 2) AS remaining_amount,
       CASE sign(remaining_amount) WHEN 1 THEN 'partial' WHEN 0 THEN 'full'
            WHEN -1 THEN 'over_refunded' ELSE 'unmatched' END AS outcome
FROM paired
