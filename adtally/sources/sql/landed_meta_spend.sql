SELECT record['date']::DATE AS date, record['account_id'] AS account_id,
    {id: record['campaign.id'], name: record['campaign.name']} AS campaign,
    {spend_usd: record['metrics.spend_usd']::DECIMAL(24, 9)} AS metrics,
    record['export_ts']::TIMESTAMPTZ AS export_ts, load_date, load_epoch, data_source
FROM ${judged_records}
WHERE feed = 'meta_spend_export' AND verdict = 'accepted'
