-- uses: dated_merchant_peers
SELECT merchant_id, peer_group_level, peer_group_size + 1 AS members
FROM dated_merchant_peers
WHERE lag = 0
