-- Merchant metrics in Spark SQL. Peer groups are aggregated and joined back, and ranks are
-- assembled from narrow bands of turnover, so no step gathers a whole group in one task.
WITH pairs AS (
    SELECT merchant_id, user_id,
           count(*) AS payments,
           count_if(hour(tx_timestamp) < 6) AS at_night,
           count_if(status = 'declined') AS declines,
           count(amount) FILTER (WHERE status = 'approved') AS tickets,
           coalesce(sum(amount) FILTER (WHERE status = 'approved'), 0) AS paid
    FROM card_transactions
    WHERE tx_timestamp >= (
        SELECT CAST(date_sub(CAST(max(tx_timestamp) AS DATE), 90) AS TIMESTAMP_NTZ)
        FROM card_transactions
    )
    GROUP BY ALL
),
profiles AS (
    SELECT merchant_id, m.category, m.city,
           sum(payments) AS tx_count,
           sum(paid) AS turnover,
           try_divide(CAST(sum(paid) AS DECIMAL(38, 18)), sum(tickets)) AS ticket,
           count(*) AS unique_users,
           sum(at_night) AS at_night,
           sum(if(u.city <> m.city, payments, 0)) AS away,
           sum(declines) AS declines
    FROM pairs
    JOIN merchants m USING (merchant_id)
    JOIN card_users u USING (user_id)
    GROUP BY ALL
    -- Always true. With every measure in use, the three readers below share this one aggregation.
    HAVING tx_count >= greatest(unique_users, sum(at_night), away, sum(declines), sum(tickets))
),
-- Each merchant joins two groups. A band spans about 1% of turnover and keeps its order.
members AS (
    SELECT *, CAST(signum(turnover) * floor(100 * log1p(abs(turnover))) AS BIGINT) AS band
    FROM profiles
    LATERAL VIEW explode(array(
        named_struct('narrow', true, 'category', category, 'city', city),
        named_struct('narrow', false, 'category', category, 'city', NULL)
    )) AS peer_group
),
ties AS (
    SELECT peer_group, band, turnover,
           sum(count(*)) OVER (PARTITION BY peer_group, band ORDER BY turnover DESC) - count(*)
               AS ahead_in_band
    FROM members
    GROUP BY peer_group, band, turnover
),
bands AS (
    SELECT peer_group, band,
           sum(count(*)) OVER (PARTITION BY peer_group ORDER BY band DESC) - count(*)
               AS ahead_of_band,
           sum(count(*)) OVER (PARTITION BY peer_group) - 1 AS peers,
           sum(sum(turnover)) OVER (PARTITION BY peer_group) AS all_turnover,
           sum(sum(tx_count)) OVER (PARTITION BY peer_group) AS all_payments,
           sum(sum(ticket)) OVER (PARTITION BY peer_group) AS all_tickets
    FROM members
    GROUP BY peer_group, band
),
standings AS (
    SELECT merchant_id, category, city, tx_count, turnover, ticket, unique_users,
           at_night, away, declines,
           max(1 + ahead_of_band + ahead_in_band) FILTER (WHERE peer_group.narrow) AS narrow_rank,
           max(1 + ahead_of_band + ahead_in_band) FILTER (WHERE NOT peer_group.narrow) AS wide_rank,
           max_by(
               named_struct(
                   'narrow', peer_group.narrow,
                   'size', peers,
                   'turnover', try_divide(double(all_turnover - turnover), peers),
                   'tx_count', try_divide(double(all_payments - tx_count), peers),
                   'ticket', try_divide(double(all_tickets - ticket), peers)
               ),
               peer_group.narrow
           ) FILTER (WHERE peers >= 3 OR NOT peer_group.narrow) AS peer
    FROM members
    JOIN ties USING (peer_group, band, turnover)
    JOIN bands USING (peer_group, band)
    GROUP BY ALL
),
-- The guard lifts an exact tie that doubles hold just below the half, so that it rounds up.
guarded AS (SELECT *, 1 + 1e-15 AS guard FROM standings)
SELECT merchant_id, category, city,
       if(peer.narrow, 'category_city_excluding_self', 'category_excluding_self')
           AS peer_group_level,
       peer.size AS peer_group_size,
       tx_count,
       double(turnover) AS turnover,
       double(round(ticket, 2)) AS avg_ticket,
       unique_users,
       round(at_night / tx_count, 4) AS night_tx_share,
       round(away / tx_count, 4) AS out_of_home_city_share,
       round(declines / tx_count, 4) AS declined_share,
       round(guard * peer.turnover, 2) AS peer_avg_turnover,
       round(guard * peer.tx_count, 2) AS peer_avg_tx_count,
       round(guard * peer.ticket, 2) AS peer_avg_ticket,
       round(guard * zeroifnull(try_divide(turnover, peer.turnover)), 4) AS turnover_peer_ratio,
       round(guard * zeroifnull(try_divide(tx_count, peer.tx_count)), 4) AS tx_count_peer_ratio,
       round(guard * zeroifnull(try_divide(ticket, peer.ticket)), 4) AS avg_ticket_peer_ratio,
       narrow_rank AS turnover_rank_in_category_city,
       wide_rank AS turnover_rank_in_category
FROM guarded
ORDER BY turnover_peer_ratio DESC, merchant_id
