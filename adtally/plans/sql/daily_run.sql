WITH landed AS MATERIALIZED (FROM ${judged_records} WHERE verdict = 'accepted'),
attribution_events AS (FROM attribution_events UNION ALL FROM ${landing_events_read}),
billing_transactions AS (FROM billing_transactions UNION ALL FROM ${landing_billing_read}),
meta_spend_export AS (FROM meta_spend_export UNION ALL FROM ${landed_meta_spend}),
google_ads_spend AS (
    FROM google_ads_spend
    UNION ALL
    SELECT record['date']::DATE, record['customer_id'], record['campaign_id'],
        record['campaign_name'], record['cost_micros']::BIGINT, load_date, load_epoch, data_source
    FROM landed WHERE feed = 'google_ads_spend'
), tiktok_spend_hourly AS (
    FROM tiktok_spend_hourly
    UNION ALL
    SELECT record['stat_hour_utc']::TIMESTAMPTZ, record['account_id'], record['campaign_id'],
        record['campaign_name'], record['currency'], record['spend']::DECIMAL(24, 9),
        load_date, load_epoch, data_source
    FROM landed WHERE feed = 'tiktok_spend_hourly'
), forex_rates AS (
    FROM forex_rates
    UNION ALL
    SELECT record['date']::DATE, record['currency'], record['usd_rate']::DECIMAL(13, 9),
        load_date, load_epoch, data_source
    FROM landed WHERE feed = 'forex_rates'
)
FROM ${marketing_performance_daily}
