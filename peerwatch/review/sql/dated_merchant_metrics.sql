-- The casts to decimal shed floating-point noise, so that exact ties round away from zero.
-- uses: dated_merchant_profiles, dated_chosen_peers
SELECT lag, merchant_id, category, city, peer_group_level, peer_group_size, tx_count,
       round(COLUMNS(['turnover', 'avg_ticket'])::DECIMAL(38, 8), 2)::DOUBLE,
       unique_users,
       round(COLUMNS('_share$')::DECIMAL(38, 12), 4)::DOUBLE,
       round(COLUMNS('^peer_avg_')::DECIMAL(38, 8), 2)::DOUBLE,
       round(COLUMNS('_ratio$')::DECIMAL(38, 12), 4)::DOUBLE,
       COLUMNS('_rank_in_')
FROM (
    SELECT *,
           ifnull(turnover::DOUBLE / nullif(peer_avg_turnover, 0), 0) AS turnover_peer_ratio,
           ifnull(tx_count / nullif(peer_avg_tx_count, 0), 0) AS tx_count_peer_ratio,
           ifnull(avg_ticket / nullif(peer_avg_ticket, 0), 0) AS avg_ticket_peer_ratio,
           rank() OVER (in_city ORDER BY turnover DESC) AS turnover_rank_in_category_city,
           rank() OVER (in_category ORDER BY turnover DESC) AS turnover_rank_in_category
    FROM dated_merchant_profiles JOIN dated_chosen_peers USING (lag, merchant_id)
    WINDOW in_city AS (PARTITION BY lag, category, city),
           in_category AS (PARTITION BY lag, category)
)
