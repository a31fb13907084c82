-- Every landed file of a known feed, with the columns that version 1 of the feed declares.
WITH feeds (feed, folder, columns, business_key) AS (VALUES
    ('attribution_events', 'source=measurement_partner/feed=events/type=event',
        MAP {'event_id': 'string', 'user_id': 'string', 'event_type': 'string',
            'platform': 'string', 'event_time_utc': 'timestamp', 'received_at_utc': 'timestamp',
            'campaign_id': 'string', 'country': 'string'},
        ['event_id']),
    ('billing_transactions', 'source=billing_partner/feed=transactions/type=transaction',
        MAP {'transaction_id': 'string', 'user_id': 'string', 'type': 'string',
            'amount_usd': 'decimal', 'created_at_utc': 'timestamp',
            'original_transaction_id': 'string'},
        ['transaction_id']),
    ('meta_spend_export', 'source=meta/feed=spend/type=daily',
        MAP {'date': 'date', 'account_id': 'string', 'campaign.id': 'string',
            'campaign.name': 'string', 'metrics.spend_usd': 'decimal', 'export_ts': 'timestamp'},
        ['date', 'campaign.id']),
    ('google_ads_spend', 'source=google/feed=spend/type=daily',
        MAP {'date': 'date', 'customer_id': 'string', 'campaign_id': 'string',
            'campaign_name': 'string', 'cost_micros': 'integer'},
        ['date', 'campaign_id']),
    ('tiktok_spend_hourly', 'source=tiktok/feed=spend/type=hourly',
        MAP {'stat_hour_utc': 'timestamp', 'account_id': 'string', 'campaign_id': 'string',
            'campaign_name': 'string', 'currency': 'string', 'spend': 'decimal'},
        ['stat_hour_utc', 'campaign_id']),
    ('forex_rates', 'source=forex_partner/feed=rates/type=daily',
        MAP {'date': 'date', 'currency': 'string', 'usd_rate': 'decimal'},
        ['date', 'currency']),
    ('platform_daily_totals', 'source=platform/feed=totals/type=daily',
        MAP {'date': 'date', 'platform': 'string', 'account_id': 'string', 'spend_usd': 'decimal'},
        ['date', 'platform', 'account_id'])
)
SELECT file_path, feed, columns, business_key,
    starts_with(file_path, folder || '/v=1/') AS is_declared,
    regexp_extract(file_path, 'load_date=([^/]+)', 1)::DATE AS load_date,
    regexp_extract(file_path, 'load_epoch=([^/]+)', 1)::BIGINT AS load_epoch
FROM (SELECT DISTINCT file_path FROM landing_lines)
JOIN feeds ON starts_with(file_path, folder || '/')
