-- uses: window_payments, merchant_risk_scores
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(merchant_city) = 0, 'merchant_city', NULL),
           if(grouping(channel) = 0, 'channel', NULL),
           if(grouping(risk_level) = 0, 'risk_level', NULL)
       ), ''), 'all') AS grouped_by,
       category, merchant_city, channel, risk_level, count(*) AS tx_count,
       coalesce(sum(paid), 0)::DOUBLE AS turnover, count(DISTINCT user_id) AS unique_users,
       avg(is_declined) AS declined_share
FROM window_payments
JOIN (SELECT merchant_id, risk_level FROM merchant_risk_scores) USING (merchant_id)
GROUP BY CUBE (category, merchant_city, channel, risk_level)
HAVING count(*) > 0
