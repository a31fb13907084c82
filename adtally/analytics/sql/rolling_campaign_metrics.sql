WITH report AS ${marketing_performance_daily}, windows AS (
    SELECT DISTINCT campaign_id, date, unnest([7, 28]) AS window_days FROM report
)
SELECT w.*, sum(spend_usd)::DECIMAL(24, 9) AS spend_usd, sum(purchases)::BIGINT AS purchases,
    sum(net_revenue)::DECIMAL(24, 9) AS net_revenue,
    sum(spend_usd) / nullif(sum(purchases)::BIGINT, 0) AS cac,
    sum(net_revenue) / nullif(sum(spend_usd), 0) AS roas
FROM windows AS w
JOIN report AS r ON r.campaign_id = w.campaign_id AND w.date - r.date BETWEEN 0 AND window_days - 1
GROUP BY ALL
