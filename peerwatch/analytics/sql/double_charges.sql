SELECT tx_id, user_id, merchant_id, amount, previous_tx_id,
       last_value(if(is_repeat, NULL, tx_id) IGNORE NULLS) OVER (
           PARTITION BY user_id, merchant_id, amount ORDER BY tx_timestamp, tx_id
       ) AS original_tx_id
FROM (
    SELECT *, lag(tx_id) OVER same_charge AS previous_tx_id,
           tx_timestamp <= lag(tx_timestamp) OVER same_charge + INTERVAL 60 SECOND AS is_repeat
    FROM (SELECT DISTINCT * FROM card_transactions)
    WHERE status = 'approved' AND amount > 0
      AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND tx_timestamp IS NOT NULL
    WINDOW same_charge AS (PARTITION BY user_id, merchant_id, amount ORDER BY tx_timestamp, tx_id)
)
QUALIFY is_repeat
