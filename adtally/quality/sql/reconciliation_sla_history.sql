WITH on_time AS (
    WITH meta_spend_export AS (FROM meta_spend_export WHERE load_date <= date + 1),
        google_ads_spend AS (FROM google_ads_spend WHERE load_date <= date + 1),
        forex_rates AS (FROM forex_rates WHERE load_date <= date + 1),
        platform_daily_totals AS (FROM platform_daily_totals WHERE load_date <= date + 1),
        tiktok_spend_hourly AS (
            FROM tiktok_spend_hourly
            WHERE load_date <= timezone('America/New_York', stat_hour_utc)::DATE + 1
        )
    FROM ${spend_reconciliation}
), verdicts AS (
    SELECT spend_date, platform, a.diff_pct AS first_diff_pct, b.diff_pct AS final_diff_pct,
        CASE WHEN a.diff_pct IS NULL THEN 'unverified'
            WHEN a.spend_truth > 0 AND 200 * abs(a.diff) > a.spend_truth THEN 'fail'
            ELSE 'pass' END AS first_status,
        CASE WHEN b.diff_pct IS NULL THEN 'unverified'
            WHEN b.spend_truth > 0 AND 200 * abs(b.diff) > b.spend_truth THEN 'fail'
            ELSE 'pass' END AS final_status
    FROM on_time AS a FULL JOIN ${spend_reconciliation} AS b USING (spend_date, platform)
)
SELECT *, avg((first_status = 'pass')::INT) OVER (
    PARTITION BY platform ORDER BY spend_date RANGE INTERVAL 27 DAY PRECEDING
) AS on_time_rate_28d
FROM verdicts
WHERE spend_date IS NOT NULL AND platform IS NOT NULL
