-- uses: top_risky_merchants
SELECT merchant_id, rank, merchant_id || chr(10) || category AS label, risk_score
FROM top_risky_merchants
WHERE rank <= 15
