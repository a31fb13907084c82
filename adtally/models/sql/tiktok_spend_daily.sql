SELECT stat_hour_local::DATE AS spend_date, account_id, campaign_id,
    max(campaign_name) AS campaign_name, currency,
    sum(spend_native)::DECIMAL(24, 9) AS spend_native, max(data_source) AS data_source
FROM ${tiktok_spend_clean}
GROUP BY ALL
