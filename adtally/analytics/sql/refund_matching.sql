WITH billing AS ${billing_clean}, refunds AS (FROM billing WHERE type = 'refund')
SELECT r.transaction_id, r.original_transaction_id, -r.amount_usd AS refund_usd,
    c.amount_usd AS charge_usd,
    (r.created_at_local::DATE - c.created_at_local::DATE)::INT AS days_to_refund,
    CASE
        WHEN c.transaction_id IS NULL THEN 'no_charge'
        WHEN r.user_id IS DISTINCT FROM c.user_id THEN 'other_user'
        WHEN ifnull(r.amount_usd, 0) >= 0 THEN 'bad_amount'
        WHEN r.created_at_utc < c.created_at_utc THEN 'before_charge'
        WHEN sum(-r.amount_usd) OVER (PARTITION BY c.transaction_id) > c.amount_usd
            THEN 'over_refunded'
        ELSE 'ok'
    END AS status
FROM refunds AS r
LEFT JOIN billing AS c ON c.transaction_id = r.original_transaction_id AND c.type = 'charge'
