SELECT DISTINCT ON (event_id) event_id, p.user_id, event_at_utc, transaction_id, amount_usd,
    (epoch_us(created_at_utc) - epoch_us(event_at_utc)) // 1000000 AS gap_seconds
FROM (FROM ${events_clean} WHERE event_type = 'purchase') AS p
LEFT JOIN (FROM ${billing_clean} WHERE type = 'charge') AS c
    ON c.user_id = p.user_id AND epoch_us(created_at_utc)
        BETWEEN epoch_us(event_at_utc) - 3600000000 AND epoch_us(event_at_utc) + 3600000000
ORDER BY abs(epoch_us(created_at_utc) - epoch_us(event_at_utc)), created_at_utc,
    transaction_id NULLS FIRST
