-- The casts to decimal shed floating-point noise, so that exact ties round away from zero.
-- uses: dated_user_profiles, dated_user_peers
SELECT lag, user_id, segment, city, risk_profile, tx_count, distinct_merchants, active_days,
       round(COLUMNS(['total_amount', 'avg_ticket'])::DECIMAL(38, 8), 2)::DOUBLE,
       round(COLUMNS('_share$')::DECIMAL(38, 12), 4)::DOUBLE,
       max_daily_tx_count, max_daily_amount,
       round(COLUMNS('^peer_avg_')::DECIMAL(38, 8), 2)::DOUBLE,
       round(COLUMNS('_ratio$')::DECIMAL(38, 12), 4)::DOUBLE,
       amount_rank_in_peer_group
FROM (
    SELECT *,
           ifnull(total_amount::DOUBLE / nullif(peer_avg_total_amount, 0), 0)
               AS total_amount_peer_ratio,
           tx_count / peer_avg_tx_count AS tx_count_peer_ratio,
           ifnull(avg_ticket / nullif(peer_avg_ticket, 0), 0) AS avg_ticket_peer_ratio,
           rank() OVER (peers ORDER BY total_amount DESC) AS amount_rank_in_peer_group
    FROM dated_user_profiles JOIN dated_user_peers USING (lag, user_id)
    WINDOW peers AS (PARTITION BY lag, segment, city)
)
