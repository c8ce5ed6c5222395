-- uses: dated_payments
SELECT lag, merchant_id, category, merchant_city AS city, count(*) AS tx_count,
       coalesce(sum(paid), 0) AS turnover, sum(paid)::DOUBLE / count(paid) AS avg_ticket,
       count(DISTINCT user_id) AS unique_users, avg(is_night) AS night_tx_share,
       avg(is_out_of_home_city) AS out_of_home_city_share, avg(is_declined) AS declined_share
FROM dated_payments
GROUP BY ALL
