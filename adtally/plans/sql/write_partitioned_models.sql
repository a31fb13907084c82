WITH stored (model, partition_date, key) AS (
    SELECT 'events_clean', event_at_local::DATE, user_id FROM ${events_clean}
    UNION ALL SELECT 'billing_clean', created_at_local::DATE, user_id FROM ${billing_clean}
    UNION ALL SELECT 'spend_daily', spend_date, campaign_id FROM ${spend_daily}
    UNION ALL SELECT 'marketing_performance_daily', date, campaign_id
        FROM ${marketing_performance_daily}
)
SELECT model, partition_date, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
FROM stored
GROUP BY ALL
