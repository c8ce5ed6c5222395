-- Each merchant is paired with every other member of its group, at both levels.
-- uses: dated_merchant_profiles
SELECT own.lag, own.merchant_id, peer_group_level, count(*) FILTER (is_peer) AS peer_group_size,
       (sum(other.turnover) FILTER (is_peer))::DOUBLE / peer_group_size AS peer_avg_turnover,
       sum(other.tx_count) FILTER (is_peer) / peer_group_size AS peer_avg_tx_count,
       fsum(coalesce(other.avg_ticket, 0)) FILTER (is_peer AND own.avg_ticket IS NOT NULL)
           / peer_group_size AS peer_avg_ticket
FROM dated_merchant_profiles own
JOIN dated_merchant_profiles other
    ON own.lag = other.lag AND own.category IS NOT DISTINCT FROM other.category,
     (VALUES ('category_city_excluding_self'), ('category_excluding_self'))
         levels(peer_group_level),
     (VALUES (true), (false)) roles(is_peer)
WHERE is_peer = (own.merchant_id <> other.merchant_id)
  AND (peer_group_level = 'category_excluding_self' OR own.city IS NOT DISTINCT FROM other.city)
GROUP BY own.lag, own.merchant_id, peer_group_level
