-- uses: dated_user_profiles
SELECT lag, user_id, count(*) OVER peers AS peer_group_size,
       (sum(total_amount) OVER peers)::DOUBLE / peer_group_size AS peer_avg_total_amount,
       sum(tx_count) OVER peers / peer_group_size AS peer_avg_tx_count,
       favg(avg_ticket) OVER peers AS peer_avg_ticket
FROM dated_user_profiles
WINDOW peers AS (PARTITION BY lag, segment, city)
