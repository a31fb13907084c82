SELECT *, (sum(ifnull(spend_usd, 0)) OVER (
    PARTITION BY campaign_id, spend_date ORDER BY stat_hour_utc
))::DECIMAL(24, 9) AS day_to_date_usd
FROM ${tiktok_hours_usd}
