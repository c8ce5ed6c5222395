-- uses: window_payments, current_queue
WITH sides AS (
    SELECT 'merchant' AS object_type, merchant_id AS object_id, user_id AS counterparty_id, *
    FROM window_payments
    UNION
    SELECT 'user', user_id, merchant_id, * FROM window_payments
)
SELECT own.object_type, own.object_id,
       row_number() OVER (
           PARTITION BY own.object_type, own.object_id
           ORDER BY amount DESC, tx_timestamp DESC, tx_id
       ) AS evidence_no,
       tx_id, tx_timestamp, amount, status, counterparty_id, other.risk_score AS counterparty_score
FROM sides
JOIN current_queue own USING (object_type, object_id)
JOIN current_queue other
    ON other.object_id = counterparty_id AND other.object_type <> own.object_type
WHERE own.risk_level <> 'low' AND amount IS NOT NULL
QUALIFY evidence_no <= 5
