SELECT channel, window_days, ifnull(sum(amount_usd), 0)::DECIMAL(24, 9) AS net_revenue,
    ifnull(sum(amount_usd) FILTER (age BETWEEN 0 AND window_days), 0)::DECIMAL(24, 9)
        AS kept_revenue,
    kept_revenue / nullif(net_revenue, 0) AS kept_share
FROM (SELECT *, unnest([1, 7, 30, 90]) AS window_days FROM ${credited_transactions}) AS t
LEFT JOIN ${campaign_channel_map} AS c ON c.campaign_id = ifnull(t.campaign_id, '(organic)')
GROUP BY channel, window_days
