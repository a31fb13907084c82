WITH touches AS ${first_touch}, orphans AS ${orphan_conversions},
accounts AS (FROM account_channel_map),
counts (test_name, failures) AS (
    SELECT 'first_touch_user_not_null', count(*) - count(user_id) FROM touches
    UNION ALL SELECT 'spend_channel_not_null', count(*) - count(channel) FROM ${spend_daily}
    UNION ALL SELECT 'map_account_not_null', count(*) - count(account_id) FROM accounts
    UNION ALL SELECT 'map_channel_not_null', count(*) - count(channel) FROM accounts
    UNION ALL SELECT 'map_platform_not_null', count(*) - count(platform) FROM accounts
    UNION ALL SELECT 'first_touch_user_unique', count(user_id)
        FROM (SELECT user_id FROM touches GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'map_account_unique', count(account_id)
        FROM (SELECT account_id FROM accounts GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'map_platform_accepted', count(*)
        FROM accounts WHERE platform NOT IN ('meta', 'tiktok', 'google')
    UNION ALL SELECT 'events_user_known', count(*) FROM orphans WHERE feed = 'attribution_events'
    UNION ALL SELECT 'billing_user_known', count(*) FROM orphans WHERE feed = 'billing_transactions'
    UNION ALL SELECT 'spend_reconciles', count(*) FROM ${reconciliation_gate}
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counts
