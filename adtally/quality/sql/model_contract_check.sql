WITH contracts (model, never_null, restricted, ids) AS (VALUES
    ('meta_spend_clean', ['spend_date', 'campaign_id', 'spend_usd'], [], ['campaign_id']),
    ('google_spend_clean', ['spend_date', 'campaign_id', 'spend_usd'], [], ['campaign_id']),
    ('tiktok_spend_clean', ['stat_hour_utc', 'campaign_id', 'spend_native'], [], ['campaign_id']),
    ('tiktok_spend_daily', ['spend_date', 'account_id', 'campaign_id', 'currency',
        'spend_native'], [], ['campaign_id']),
    ('forex_rates_clean', ['rate_date', 'currency', 'usd_rate'], [], []),
    ('platform_totals_clean', ['spend_date', 'platform', 'account_id', 'spend_usd'], ['platform'],
        []),
    ('events_clean', ['event_id'], ['event_type'], ['campaign_id']),
    ('billing_clean', ['transaction_id', 'amount_usd'], ['type'], []),
    ('tiktok_spend_usd', ['spend_date', 'spend_usd'], [], ['campaign_id']),
    ('spend_daily', ['spend_date', 'spend_usd'], ['platform'], ['campaign_id']),
    ('campaign_channel_map', ['campaign_id'], ['platform'], ['campaign_id']),
    ('first_touch', ['user_id'], [], ['first_touch_campaign_id']),
    ('events_daily', ['event_date'], [], ['campaign_id']),
    ('revenue_daily', ['transaction_date', 'gross_revenue', 'refund_amount', 'net_revenue'], [],
        ['campaign_id']),
    ('spend_reconciliation', ['spend_date', 'spend_ours', 'spend_truth', 'diff'], ['platform'],
        []),
    ('marketing_performance_daily', ['date', 'spend_usd', 'gross_revenue', 'refund_amount',
        'net_revenue'], ['platform'], ['campaign_id'])
), rules (model, column_name, rule) AS (
    SELECT model, unnest(never_null), 'not_null' FROM contracts
    UNION ALL SELECT model, unnest(restricted), 'allowed_values' FROM contracts
    UNION ALL SELECT model, unnest(ids), 'clean_id' FROM contracts
    UNION ALL SELECT model, NULL, 'schema' FROM contracts
), records (model, record) AS (
    SELECT 'meta_spend_clean', to_json(r) FROM ${meta_spend_clean} AS r
    UNION ALL SELECT 'google_spend_clean', to_json(r) FROM ${google_spend_clean} AS r
    UNION ALL SELECT 'tiktok_spend_clean', to_json(r) FROM ${tiktok_spend_clean} AS r
    UNION ALL SELECT 'tiktok_spend_daily', to_json(r) FROM ${tiktok_spend_daily} AS r
    UNION ALL SELECT 'forex_rates_clean', to_json(r) FROM ${forex_rates_clean} AS r
    UNION ALL SELECT 'platform_totals_clean', to_json(r) FROM ${platform_totals_clean} AS r
    UNION ALL SELECT 'events_clean', to_json(r) FROM ${events_clean} AS r
    UNION ALL SELECT 'billing_clean', to_json(r) FROM ${billing_clean} AS r
    UNION ALL SELECT 'tiktok_spend_usd', to_json(r) FROM ${tiktok_spend_usd} AS r
    UNION ALL SELECT 'spend_daily', to_json(r) FROM ${spend_daily} AS r
    UNION ALL SELECT 'campaign_channel_map', to_json(r) FROM ${campaign_channel_map} AS r
    UNION ALL SELECT 'first_touch', to_json(r) FROM ${first_touch} AS r
    UNION ALL SELECT 'events_daily', to_json(r) FROM ${events_daily} AS r
    UNION ALL SELECT 'revenue_daily', to_json(r) FROM ${revenue_daily} AS r
    UNION ALL SELECT 'spend_reconciliation', to_json(r) FROM ${spend_reconciliation} AS r
    UNION ALL SELECT 'marketing_performance_daily', to_json(r) FROM ${marketing_performance_daily} AS r
)
SELECT model, column_name, rule, count(record) FILTER (CASE
    WHEN rule = 'not_null' THEN text IS NULL
    WHEN rule = 'clean_id' THEN regexp_matches(text, '^[\t-\r\x{85}\pZ]|([\t-\r\x{85}\pZ]|\.0)$')
    WHEN column_name = 'event_type' THEN text NOT IN ('install', 'trial_start', 'purchase')
    WHEN column_name = 'type' THEN text NOT IN ('charge', 'refund')
    WHEN column_name = 'platform' THEN text NOT IN ('meta', 'tiktok', 'google')
END) AS violations
FROM (SELECT *, record ->> column_name AS text FROM rules LEFT JOIN records USING (model))
GROUP BY model, column_name, rule
