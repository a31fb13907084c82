-- Every raw row of every feed in one shape, with its key and content as JSON.
SELECT 'attribution_events' AS feed, load_date, load_epoch,
    received_at_utc AS newest_at, timezone('America/New_York', event_time_utc)::DATE AS day,
    json_array(event_id) AS key,
    json_array(event_id, user_id, event_type, platform, event_time_utc, received_at_utc,
        campaign_id, country) AS content
FROM attribution_events
UNION ALL
SELECT 'billing_transactions', load_date, load_epoch, created_at_utc,
    timezone('America/New_York', created_at_utc)::DATE, json_array(transaction_id),
    json_array(transaction_id, user_id, type, amount_usd::TEXT, created_at_utc,
        original_transaction_id)
FROM billing_transactions
UNION ALL
SELECT 'tiktok_spend_hourly', load_date, load_epoch, stat_hour_utc,
    timezone('America/New_York', stat_hour_utc)::DATE, json_array(stat_hour_utc, campaign_id),
    json_array(stat_hour_utc, account_id, campaign_id, campaign_name, currency, spend::TEXT)
FROM tiktok_spend_hourly
UNION ALL
SELECT 'meta_spend_export', load_date, load_epoch, timezone('UTC', date::TIMESTAMP), date,
    json_array(date, campaign.id),
    json_array(date, account_id, campaign.id, campaign.name, metrics.spend_usd::TEXT, export_ts)
FROM meta_spend_export
UNION ALL
SELECT 'google_ads_spend', load_date, load_epoch, timezone('UTC', date::TIMESTAMP), date,
    json_array(date, campaign_id),
    json_array(date, customer_id, campaign_id, campaign_name, cost_micros)
FROM google_ads_spend
UNION ALL
SELECT 'forex_rates', load_date, load_epoch, timezone('UTC', date::TIMESTAMP), date,
    json_array(date, currency), json_array(date, currency, usd_rate::TEXT)
FROM forex_rates
UNION ALL
SELECT 'platform_daily_totals', load_date, load_epoch, timezone('UTC', date::TIMESTAMP),
    date, json_array(date, platform, account_id),
    json_array(date, platform, account_id, spend_usd::TEXT)
FROM platform_daily_totals
