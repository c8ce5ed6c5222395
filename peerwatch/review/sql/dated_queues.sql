-- uses: dated_rule_results
SELECT *,
       CASE WHEN risk_score >= if(object_type = 'merchant', 65, 70) THEN 'high'
            WHEN risk_score >= 40 THEN 'medium'
            ELSE 'low' END AS risk_level,
       row_number() OVER (
           PARTITION BY lag, object_type ORDER BY risk_score DESC, peer_ratio DESC, object_id
       ) AS rank
FROM (
    SELECT lag, object_type, object_id, tx_count,
           arg_min(metric_value, rule_no) AS peer_ratio,
           list(flag ORDER BY rule_no) AS flags,
           round_even(sum(weight * component ORDER BY rule_no) * 100 * 10, 0) / 10 AS risk_score,
           coalesce(string_agg(phrase, '; ' ORDER BY rule_no) FILTER (flag = 1),
                    'no strong risk signal') AS risk_reasons
    FROM dated_rule_results
    GROUP BY lag, object_type, object_id, tx_count
)
