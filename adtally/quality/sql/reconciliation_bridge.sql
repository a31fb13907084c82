WITH steps (ad_feed, spend_date, amount, step) AS (
    SELECT 'meta', date, metrics.spend_usd, 1 FROM meta_spend_export
    UNION ALL SELECT 'google', date, cost_micros * 0.000001, 1 FROM google_ads_spend
    UNION ALL SELECT 'tiktok', timezone('UTC', stat_hour_utc)::DATE, spend, 1
        FROM tiktok_spend_hourly
    UNION ALL SELECT 'tiktok', timezone('UTC', stat_hour_utc)::DATE, spend_native, 2
        FROM ${tiktok_spend_clean}
    UNION ALL SELECT 'tiktok', stat_hour_local::DATE, spend_native, 3 FROM ${tiktok_spend_clean}
    UNION ALL SELECT ad_feed, spend_date, spend_usd, unnest(if(ad_feed = 'tiktok', [4], [2, 3, 4]))
        FROM ${account_spend}
    UNION ALL SELECT platform, spend_date, spend_usd, 5 FROM ${platform_totals_clean}
)
SELECT ad_feed, spend_date,
    ifnull(sum(amount) FILTER (step = 1), 0)::DECIMAL(24, 9) AS raw_amount,
    ifnull(sum(amount) FILTER (step = 2), 0)::DECIMAL(24, 9) AS deduped_amount,
    ifnull(sum(amount) FILTER (step = 3), 0)::DECIMAL(24, 9) AS local_day_amount,
    ifnull(sum(amount) FILTER (step = 4), 0)::DECIMAL(24, 9) AS usd_amount,
    ifnull(sum(amount) FILTER (step = 5), 0)::DECIMAL(24, 9) AS truth_usd
FROM steps
WHERE ad_feed IN ('meta', 'google', 'tiktok') AND spend_date IS NOT NULL
GROUP BY ALL
