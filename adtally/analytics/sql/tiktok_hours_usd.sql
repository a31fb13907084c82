SELECT campaign_id, stat_hour_utc, stat_hour_local::DATE AS spend_date,
    round(spend_native * if(h.currency = 'USD', 1.0, usd_rate), 9)::DECIMAL(24, 9) AS spend_usd
FROM ${tiktok_spend_clean} AS h
LEFT JOIN ${forex_rates_clean} AS r ON rate_date = stat_hour_local::DATE AND r.currency = h.currency
WHERE campaign_id IS NOT NULL AND stat_hour_utc IS NOT NULL
