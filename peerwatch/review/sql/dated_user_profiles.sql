-- uses: dated_payments
SELECT lag, user_id, segment, user_city AS city, risk_profile, count(*) AS tx_count,
       count(DISTINCT merchant_id) AS distinct_merchants, count(DISTINCT tx_date) AS active_days,
       coalesce(sum(paid), 0) AS total_amount, sum(paid)::DOUBLE / count(paid) AS avg_ticket,
       avg(is_night) AS night_tx_share, avg(is_out_of_home_city) AS out_of_home_city_share,
       avg(is_declined) AS declined_share,
       max(that_day_count) AS max_daily_tx_count, max(that_day_paid)::DOUBLE AS max_daily_amount
FROM (
    SELECT *, count(*) OVER that_day AS that_day_count,
           coalesce(sum(paid) OVER that_day, 0) AS that_day_paid
    FROM dated_payments
    WINDOW that_day AS (PARTITION BY lag, user_id, tx_date)
)
GROUP BY ALL
