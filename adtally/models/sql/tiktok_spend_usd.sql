SELECT spend_date, account_id, campaign_id, campaign_name,
    round(spend_native * if(d.currency = 'USD', 1.0, usd_rate), 9)::DECIMAL(24, 9) AS spend_usd,
    concat_ws('|', d.data_source, r.data_source) AS data_source
FROM ${tiktok_spend_daily} AS d
LEFT JOIN ${forex_rates_clean} AS r ON d.spend_date = r.rate_date AND d.currency = r.currency
