WITH months AS (
    SELECT category, date_trunc('month', tx_timestamp)::DATE AS tx_month, count(*) AS tx_count,
           coalesce(sum(amount) FILTER (status = 'approved'), 0)::DOUBLE AS turnover,
           count(DISTINCT merchant_id) AS active_merchants, count(DISTINCT user_id) AS unique_users,
           count(*) FILTER (hour(tx_timestamp) <= 5) / count(*) AS night_tx_share,
           count(*) FILTER (status = 'declined') / count(*) AS declined_share
    FROM card_transactions JOIN merchants USING (merchant_id)
    WHERE tx_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.turnover / nullif(earlier.turnover, 0) AS turnover_vs_previous
FROM months this
LEFT JOIN months earlier
    ON earlier.category IS NOT DISTINCT FROM this.category
   AND earlier.tx_month + INTERVAL 1 MONTH = this.tx_month
