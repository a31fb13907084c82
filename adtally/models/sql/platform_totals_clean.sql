SELECT DISTINCT ON (date, platform, account_id)
    date AS spend_date, platform, account_id, spend_usd, data_source
FROM platform_daily_totals
ORDER BY load_epoch DESC, spend_usd DESC, load_date DESC, data_source DESC
