SELECT * EXCLUDE (change_type)
FROM (FROM card_transactions UNION ALL BY NAME FROM tx_corrections)
QUALIFY change_type IS DISTINCT FROM 'delete'
    AND row_number() OVER (
        PARTITION BY tx_id ORDER BY posted_at DESC, correction_id DESC NULLS LAST
    ) = 1
