SELECT tx_id, count(*) OVER user_hour AS user_tx_1h, count(*) OVER user_day AS user_tx_24h,
       coalesce(sum(amount) FILTER (status = 'approved') OVER user_day, 0)::DOUBLE
           AS user_amount_24h,
       count(*) OVER merchant_hour AS merchant_tx_1h,
       (micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros, tx_id)) // 1000000
           AS seconds_since_previous
FROM (SELECT DISTINCT *, epoch_us(tx_timestamp) AS micros FROM card_transactions)
WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND micros IS NOT NULL
WINDOW user_hour AS (PARTITION BY user_id ORDER BY micros RANGE 3599999999 PRECEDING),
       user_day AS (PARTITION BY user_id ORDER BY micros RANGE 86399999999 PRECEDING),
       merchant_hour AS (PARTITION BY merchant_id ORDER BY micros RANGE 3599999999 PRECEDING)
