-- uses: dated_merchant_peers
SELECT * EXCLUDE (lag, peer_group_size) FROM dated_merchant_peers WHERE lag = 0
