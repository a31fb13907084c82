FROM (
    SELECT 'attribution_events' AS feed, event_id AS record_id, user_id, event_type AS record_type,
        event_at_utc AS occurred_at_utc, NULL::DECIMAL(24, 9) AS amount_usd
    FROM ${events_clean}
    UNION ALL
    SELECT 'billing_transactions', transaction_id, user_id, type, created_at_utc, amount_usd
    FROM ${billing_clean}
)
ANTI JOIN ${first_touch} USING (user_id)
WHERE user_id IS NOT NULL
