SELECT *
FROM card_transactions
WHERE posted_at <= (SELECT max(posted_at) - INTERVAL 7 DAY FROM card_transactions)
