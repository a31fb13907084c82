SELECT DISTINCT ON (stat_hour_utc, campaign_id)
    stat_hour_utc, timezone('America/New_York', stat_hour_utc) AS stat_hour_local, account_id,
    campaign_id, campaign_name, currency, spend AS spend_native, data_source
FROM tiktok_spend_hourly
ORDER BY load_epoch DESC, account_id DESC, campaign_name DESC, currency DESC, spend DESC,
    load_date DESC, data_source DESC
