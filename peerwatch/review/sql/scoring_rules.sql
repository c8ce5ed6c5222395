-- The standard scorecards, in rule order.
SELECT object_type, rule_no, metric, weight::DOUBLE AS weight, baseline, span::DOUBLE AS span,
       threshold::DOUBLE AS threshold, flag_name, phrase
FROM (VALUES
    ('merchant', 1, 'turnover_peer_ratio', 0.35, 1, 3, 3, 'flag_high_turnover_vs_peer',
     'turnover is much higher than category-city peers'),
    ('merchant', 2, 'avg_ticket_peer_ratio', 0.2, 1, 2, 1.7, 'flag_high_avg_ticket_vs_peer',
     'average ticket is unusually high'),
    ('merchant', 3, 'tx_count_peer_ratio', 0.2, 1, 2.5, 2.2, 'flag_high_tx_count_vs_peer',
     'transaction count is unusually high'),
    ('merchant', 4, 'night_tx_share', 0.15, 0, 0.4, 0.25, 'flag_high_night_share',
     'high share of night transactions'),
    ('merchant', 5, 'declined_share', 0.1, 0, 0.1, 0.08, 'flag_high_declined_share',
     'high declined transaction share'),
    ('user', 1, 'total_amount_peer_ratio', 0.25, 1, 4, 3, 'flag_high_amount_vs_peer',
     'total amount is much higher than segment-city peers'),
    ('user', 2, 'tx_count_peer_ratio', 0.2, 1, 4, 3, 'flag_high_tx_count_vs_peer',
     'transaction count is unusually high'),
    ('user', 3, 'max_daily_tx_count', 0.2, 0, 30, 25, 'flag_burst_activity',
     'burst-like daily activity'),
    ('user', 4, 'night_tx_share', 0.15, 0, 0.45, 0.3, 'flag_high_night_share',
     'high share of night transactions'),
    ('user', 5, 'distinct_merchants', 0.1, 0, 35, 25, 'flag_many_merchants',
     'transactions across many merchants'),
    ('user', 6, 'declined_share', 0.1, 0, 0.2, 0.1, 'flag_high_declined_share',
     'high declined transaction share')
) rules(object_type, rule_no, metric, weight, baseline, span, threshold, flag_name, phrase)
