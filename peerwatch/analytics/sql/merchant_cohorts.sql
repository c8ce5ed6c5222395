SELECT cohort_month, date_diff('month', cohort_month, tx_timestamp::DATE) AS months_since,
       cohort_size, count(DISTINCT merchant_id) AS active_merchants,
       active_merchants / cohort_size AS active_share, count(*) AS tx_count,
       coalesce(sum(amount) FILTER (status = 'approved'), 0)::DOUBLE AS turnover,
       count(*) FILTER (status = 'declined') / count(*) AS declined_share
FROM card_transactions
JOIN (
    SELECT merchant_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM merchants
) USING (merchant_id)
WHERE tx_timestamp >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
