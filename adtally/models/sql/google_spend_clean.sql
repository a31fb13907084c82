SELECT DISTINCT ON (date, campaign_id)
    date AS spend_date, customer_id AS account_id, campaign_id, campaign_name,
    (cost_micros * 0.000001)::DECIMAL(24, 9) AS spend_usd, data_source
FROM google_ads_spend
ORDER BY load_epoch DESC, customer_id DESC, campaign_name DESC, cost_micros DESC,
    load_date DESC, data_source DESC
