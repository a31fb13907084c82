WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS time_grain,
        unnest([date, date_trunc('week', date), date_trunc('month', date), NULL])::DATE
            AS period_start
    FROM ${marketing_performance_daily}
), members AS (
    SELECT *, unnest(['campaign', 'channel', 'platform', 'total']) AS dimension,
        unnest([campaign_id, channel, platform, NULL]) AS member
    FROM periods
)
SELECT time_grain, period_start, dimension, member, sum(spend_usd)::DECIMAL(24, 9) AS spend_usd,
    sum(COLUMNS(['installs', 'trials', 'purchases']))::BIGINT,
    sum(COLUMNS(['gross_revenue', 'refund_amount', 'net_revenue']))::DECIMAL(24, 9),
    sum(spend_usd) / nullif(sum(purchases)::BIGINT, 0) AS cac,
    sum(net_revenue) / nullif(sum(spend_usd), 0) AS roas
FROM members
GROUP BY 1, 2, 3, 4
