-- The file of every row of the tables that hold users.
SELECT 'attribution_events' AS table_name, data_source FROM attribution_events
UNION ALL SELECT 'billing_transactions', data_source FROM billing_transactions
UNION ALL SELECT 'events_clean', data_source FROM ${events_clean}
UNION ALL SELECT 'billing_clean', data_source FROM ${billing_clean}
UNION ALL SELECT 'first_touch', data_source FROM ${first_touch}
