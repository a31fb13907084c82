SELECT event_date AS date, campaign_id, installs, trials, purchases, 0 AS net_revenue
FROM ${events_daily}
UNION ALL
SELECT transaction_date, campaign_id, 0, 0, 0, ifnull(net_revenue, 0) FROM ${revenue_daily}
