SELECT record['transaction_id'] AS transaction_id, record['user_id'] AS user_id,
    record['type'] AS type, record['amount_usd']::DECIMAL(24, 9) AS amount_usd,
    record['created_at_utc']::TIMESTAMPTZ AS created_at_utc,
    record['original_transaction_id'] AS original_transaction_id,
    load_date, load_epoch, data_source
FROM ${judged_records}
WHERE feed = 'billing_transactions' AND verdict = 'accepted'
