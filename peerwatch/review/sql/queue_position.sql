-- uses: current_queue
SELECT object_type, object_id, rank, risk_score, risk_level FROM current_queue
