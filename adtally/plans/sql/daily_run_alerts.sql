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
), platform_daily_totals AS (
    FROM platform_daily_totals
    UNION ALL
    SELECT record['date']::DATE, record['platform'], record['account_id'],
        record['spend_usd']::DECIMAL(24, 9), load_date, load_epoch, data_source
    FROM landed WHERE feed = 'platform_daily_totals'
), found (kind, subject, problem, occurrences) AS (
    SELECT 'load', feed, unnest(['malformed', 'mistyped']), unnest([malformed, mistyped])
    FROM ${stage_raw_feeds}
    UNION ALL
    SELECT 'feed_contract', feed, rule, violations
    FROM ${feed_contract_check} JOIN ${landed_files} USING (file_path)
    WHERE rule <> 'malformed'
    UNION ALL
    SELECT 'model_contract', model, rule, violations FROM ${model_contract_check}
    UNION ALL
    -- The run judges freshness a day later than the plain check does.
    SELECT 'freshness', feed, if(age_seconds + 86400 <= 2 * period, 'warn', 'error'), 1
    FROM ${source_freshness} JOIN ${feed_periods} USING (feed)
    WHERE (age_seconds + 86400 <= period) IS NOT TRUE
    UNION ALL
    SELECT 'test', test_name, 'fail', failures FROM ${data_test_suite}
)
SELECT kind, subject, problem, sum(occurrences)::BIGINT AS occurrences
FROM found
GROUP BY ALL
HAVING sum(occurrences) > 0
