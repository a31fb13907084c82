WITH facts AS (
    SELECT stat_hour_utc AS happened, campaign_id, spend_usd FROM ${tiktok_hours_usd}
    UNION ALL BY NAME
    SELECT event_at_utc AS happened, campaign_id, event_type FROM ${credited_events}
    UNION ALL BY NAME
    SELECT created_at_utc AS happened, campaign_id, charged, refunded, amount_usd
    FROM ${credited_transactions}
), hours AS (
    SELECT to_timestamp(floor(epoch(happened) / 3600) * 3600) AS hour_utc, campaign_id,
        ifnull(sum(spend_usd), 0)::DECIMAL(24, 9) AS spend_usd,
        count(*) FILTER (event_type = 'install') AS installs,
        count(*) FILTER (event_type = 'trial_start') AS trials,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        ifnull(sum(charged), 0)::DECIMAL(24, 9) AS gross_revenue,
        ifnull(sum(refunded), 0)::DECIMAL(24, 9) AS refund_amount,
        ifnull(sum(amount_usd), 0)::DECIMAL(24, 9) AS net_revenue
    FROM facts
    WHERE happened IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM tiktok_spend_hourly)
    GROUP BY ALL
)
SELECT hour_utc, timezone('America/New_York', hour_utc) AS hour_local, * EXCLUDE (hour_utc),
    spend_usd / nullif(purchases, 0) AS cac, net_revenue / nullif(spend_usd, 0) AS roas
FROM hours
