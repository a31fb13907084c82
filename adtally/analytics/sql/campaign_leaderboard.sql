WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, channel, campaign_id,
        sum(spend_usd)::DECIMAL(24, 9) AS spend_usd,
        sum(net_revenue)::DECIMAL(24, 9) AS net_revenue,
        sum(net_revenue - spend_usd)::DECIMAL(24, 9) AS margin_usd,
        sum(net_revenue) / sum(spend_usd) AS roas
    FROM ${marketing_performance_daily}
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(spend_usd) > 0
), places AS (
    SELECT month_start, channel, unnest(['best', 'worst']) AS side, unnest([
        row_number() OVER (PARTITION BY month_start, channel ORDER BY margin_usd DESC, campaign_id),
        row_number() OVER (PARTITION BY month_start, channel ORDER BY margin_usd, campaign_id)
    ])::INT AS place, * EXCLUDE (month_start, channel)
    FROM months
)
FROM places WHERE place <= 5
