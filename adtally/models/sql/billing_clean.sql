SELECT DISTINCT ON (transaction_id)
    transaction_id, user_id, type, amount_usd, created_at_utc,
    timezone('America/New_York', created_at_utc) AS created_at_local,
    original_transaction_id, data_source
FROM billing_transactions
ORDER BY load_epoch DESC, user_id DESC, type DESC, amount_usd DESC, created_at_utc DESC,
    original_transaction_id DESC, load_date DESC, data_source DESC
