-- uses: window_payments
SELECT user_id, burst_start, count(*) AS burst_tx_count,
       coalesce(sum(paid), 0)::DOUBLE AS burst_amount,
       count(DISTINCT merchant_id) AS burst_merchants, count(DISTINCT category) AS burst_categories,
       count(*) / all_payments AS burst_share
FROM (
    SELECT DISTINCT user_id, tx_date AS burst_start,
           count(*) OVER (PARTITION BY user_id) AS all_payments
    FROM window_payments
)
JOIN window_payments USING (user_id)
WHERE tx_date BETWEEN burst_start AND burst_start + 3
GROUP BY user_id, burst_start, all_payments
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY burst_tx_count DESC, burst_start) = 1
