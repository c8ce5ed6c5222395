SELECT tx_date, count(*) AS tx_count, sum(paid)::DOUBLE AS amount,
       count(*) FILTER (posted_date > tx_date) AS late_count,
       sum(if(posted_date > tx_date, paid, 0))::DOUBLE AS late_amount
FROM (
    SELECT tx_timestamp::DATE AS tx_date, posted_at::DATE AS posted_date,
           coalesce(amount, 0) AS paid
    FROM card_transactions
    WHERE status = 'approved' AND tx_timestamp IS NOT NULL
)
GROUP BY tx_date
