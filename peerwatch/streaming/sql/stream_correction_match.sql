SELECT DISTINCT correction_id, tx_id, change_type, t.status AS old_status, c.status AS new_status,
       t.amount AS old_amount, c.amount AS new_amount,
       epoch_us(c.posted_at - t.posted_at) // 1000000 AS delay_seconds
FROM tx_corrections c JOIN card_transactions t USING (tx_id)
WHERE c.posted_at BETWEEN t.posted_at AND t.posted_at + INTERVAL 168 HOUR
