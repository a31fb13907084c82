WITH stored AS (
    SELECT 'attribution_events' AS feed, load_date, user_id FROM attribution_events
    UNION ALL SELECT 'billing_transactions', load_date, user_id FROM billing_transactions
), fates AS (
    SELECT *, CASE WHEN user_id IN (SELECT user_id FROM erasure_requests) THEN 'erased'
        WHEN load_date < '2025-11-15' THEN 'expired' ELSE 'kept' END AS fate
    FROM stored
)
SELECT feed, load_date, count(*) AS rows_before, count(*) FILTER (fate = 'erased') AS rows_erased,
    count(*) FILTER (fate = 'expired') AS rows_expired,
    count(*) FILTER (fate = 'kept') AS rows_after
FROM fates
GROUP BY ALL
