WITH deadline AS (SELECT epoch(TIMESTAMPTZ '2026-02-15 12:00:00Z')),
attribution_events AS (FROM attribution_events WHERE load_epoch <= (FROM deadline)),
billing_transactions AS (FROM billing_transactions WHERE load_epoch <= (FROM deadline)),
meta_spend_export AS (FROM meta_spend_export WHERE load_epoch <= (FROM deadline)),
google_ads_spend AS (FROM google_ads_spend WHERE load_epoch <= (FROM deadline)),
tiktok_spend_hourly AS (FROM tiktok_spend_hourly WHERE load_epoch <= (FROM deadline)),
forex_rates AS (FROM forex_rates WHERE load_epoch <= (FROM deadline))
SELECT *, CASE WHEN r.date IS NOT NULL THEN concat_ws(',',
    if(EXISTS (FROM google_ads_spend WHERE date = r.date), NULL, 'google'),
    if(EXISTS (FROM meta_spend_export WHERE date = r.date), NULL, 'meta'),
    if(EXISTS (
        FROM tiktok_spend_hourly WHERE timezone('America/New_York', stat_hour_utc)::DATE = r.date
    ), NULL, 'tiktok')
) END AS missing_feeds
FROM ${marketing_performance_daily} AS r
