SELECT DISTINCT ON (date, campaign.id)
    date AS spend_date, account_id, campaign.id AS campaign_id, campaign.name AS campaign_name,
    metrics.spend_usd AS spend_usd, export_ts AS exported_at, data_source
FROM meta_spend_export
ORDER BY export_ts DESC, load_epoch DESC, account_id DESC, campaign.name DESC,
    metrics.spend_usd DESC, load_date DESC, data_source DESC
