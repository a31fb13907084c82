WITH new_events AS MATERIALIZED ${landing_events_read},
new_billing AS MATERIALIZED ${landing_billing_read},
erased AS (
    WITH attribution_events AS (FROM attribution_events ANTI JOIN erasure_requests USING (user_id)),
    billing_transactions AS (FROM billing_transactions ANTI JOIN erasure_requests USING (user_id))
    FROM ${user_level_origins}
), loaded AS (
    WITH attribution_events AS (
        FROM (FROM attribution_events UNION ALL FROM new_events)
        ANTI JOIN erasure_requests USING (user_id)
    ), billing_transactions AS (
        FROM (FROM billing_transactions UNION ALL FROM new_billing)
        ANTI JOIN erasure_requests USING (user_id)
    )
    FROM ${user_level_origins}
), blocked AS (
    SELECT 'attribution_events', data_source
    FROM new_events SEMI JOIN erasure_requests USING (user_id)
    UNION ALL
    SELECT 'billing_transactions', data_source
    FROM new_billing SEMI JOIN erasure_requests USING (user_id)
)
SELECT table_name, data_source, count(*) FILTER (moment = 1) AS rows_before,
    count(*) FILTER (moment = 2) AS rows_after_erasure,
    count(*) FILTER (moment = 3) AS rows_after_load, count(*) FILTER (moment = 4) AS rows_blocked
FROM (
    SELECT 1 AS moment, * FROM ${user_level_origins}
    UNION ALL SELECT 2, * FROM erased
    UNION ALL SELECT 3, * FROM loaded
    UNION ALL SELECT 4, * FROM blocked
)
GROUP BY table_name, data_source
