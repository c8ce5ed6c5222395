-- uses: dated_merchant_peers
SELECT *
FROM dated_merchant_peers
WHERE peer_group_size >= 3 OR peer_group_level = 'category_excluding_self'
QUALIFY row_number() OVER (PARTITION BY lag, merchant_id ORDER BY peer_group_level) = 1
