-- User metrics in Spark SQL. Peer groups are aggregated and joined back, and ranks are assembled
-- from narrow bands of the total amount, so no step gathers a whole group in one task.
WITH recent AS (
    SELECT user_id, merchant_id, status,
           CAST(tx_timestamp AS DATE) AS day,
           hour(tx_timestamp) < 6 AS is_night,
           if(status = 'approved', amount, NULL) AS approved
    FROM card_transactions
    WHERE tx_timestamp >= (
        SELECT CAST(date_sub(CAST(max(tx_timestamp) AS DATE), 90) AS TIMESTAMP_NTZ)
        FROM card_transactions
    )
),
-- A user's days and a user's merchants are grouped apart, so that no task holds both.
days AS (
    SELECT user_id, day,
           count(*) AS payments,
           count_if(is_night) AS at_night,
           count_if(u.city <> m.city) AS away,
           count_if(status = 'declined') AS declines,
           count(approved) AS tickets,
           sum(coalesce(approved, 0)) AS paid
    FROM recent
    -- With null-safe keys the join has a shuffle of its own, in which a hot user can be split.
    JOIN (SELECT user_id AS known_id, city FROM card_users WHERE user_id IS NOT NULL) u
        ON user_id <=> known_id
    JOIN merchants m USING (merchant_id)
    GROUP BY ALL
),
reach AS (
    SELECT user_id, count(*) AS distinct_merchants
    FROM (SELECT DISTINCT user_id, merchant_id FROM recent)
    SEMI JOIN merchants USING (merchant_id)
    GROUP BY user_id
),
profiles AS (
    SELECT user_id,
           sum(payments) AS tx_count,
           count(*) AS active_days,
           sum(paid) AS paid,
           try_divide(CAST(sum(paid) AS DECIMAL(38, 18)), sum(tickets)) AS ticket,
           sum(at_night) AS at_night,
           sum(away) AS away,
           sum(declines) AS declines,
           max(payments) AS busiest_day,
           max(paid) AS costliest_day
    FROM days
    GROUP BY user_id
),
-- A band spans about 1% of the amount and keeps its order.
members AS (
    SELECT profiles.*, distinct_merchants, risk_profile,
           struct(segment, city) AS peer_group,
           CAST(signum(paid) * floor(100 * log1p(abs(paid))) AS BIGINT) AS band
    FROM profiles
    JOIN reach USING (user_id)
    JOIN card_users USING (user_id)
    -- Always true. With every measure in use, the three readers below share one aggregation.
    WHERE tx_count >= greatest(
        distinct_merchants, active_days, at_night, away, declines, busiest_day,
        signum(ticket), signum(costliest_day)
    )
),
ties AS (
    SELECT peer_group, band, paid,
           sum(count(*)) OVER (PARTITION BY peer_group, band ORDER BY paid DESC) - count(*)
               AS ahead_in_band
    FROM members
    GROUP BY peer_group, band, paid
),
bands AS (
    SELECT peer_group, band,
           sum(count(*)) OVER (PARTITION BY peer_group ORDER BY band DESC) - count(*)
               AS ahead_of_band,
           sum(count(*)) OVER (PARTITION BY peer_group) AS peers,
           sum(count(ticket)) OVER (PARTITION BY peer_group) AS peers_with_ticket,
           sum(sum(paid)) OVER (PARTITION BY peer_group) AS all_paid,
           sum(sum(tx_count)) OVER (PARTITION BY peer_group) AS all_payments,
           sum(sum(ticket)) OVER (PARTITION BY peer_group) AS all_tickets
    FROM members
    GROUP BY peer_group, band
),
-- The guard lifts an exact tie that doubles hold just below the half, so that it rounds up.
standings AS (
    SELECT *,
           double(all_paid) / peers AS usual_paid,
           all_payments / peers AS usual_payments,
           try_divide(double(all_tickets), peers_with_ticket) AS usual_ticket,
           1 + 1e-15 AS guard
    FROM members
    JOIN ties USING (peer_group, band, paid)
    JOIN bands USING (peer_group, band)
)
SELECT user_id, peer_group.segment, peer_group.city, risk_profile,
       tx_count, distinct_merchants, active_days,
       double(paid) AS total_amount,
       double(round(ticket, 2)) AS avg_ticket,
       round(at_night / tx_count, 4) AS night_tx_share,
       round(away / tx_count, 4) AS out_of_home_city_share,
       round(declines / tx_count, 4) AS declined_share,
       busiest_day AS max_daily_tx_count,
       double(costliest_day) AS max_daily_amount,
       round(guard * usual_paid, 2) AS peer_avg_total_amount,
       round(guard * usual_payments, 2) AS peer_avg_tx_count,
       round(guard * usual_ticket, 2) AS peer_avg_ticket,
       round(guard * zeroifnull(try_divide(paid, usual_paid)), 4) AS total_amount_peer_ratio,
       round(guard * zeroifnull(try_divide(tx_count, usual_payments)), 4) AS tx_count_peer_ratio,
       round(guard * zeroifnull(try_divide(ticket, usual_ticket)), 4) AS avg_ticket_peer_ratio,
       1 + ahead_of_band + ahead_in_band AS amount_rank_in_peer_group
FROM standings
ORDER BY total_amount_peer_ratio DESC, user_id
