-- uses: dated_queues, latest_payment
SELECT latest_date - lag AS as_of_date, object_type, object_id,
       tx_count, risk_score, risk_level, rank
FROM dated_queues, latest_payment
WHERE lag <= 49
