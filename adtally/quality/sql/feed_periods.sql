-- How often each feed is due, in seconds.
SELECT unnest(['attribution_events', 'billing_transactions', 'tiktok_spend_hourly']) AS feed,
    3600 AS period
UNION ALL
SELECT unnest(['meta_spend_export', 'google_ads_spend', 'forex_rates', 'platform_daily_totals']),
    86400
