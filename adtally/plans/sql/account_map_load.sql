WITH faults (rule, bad_value) AS (
    SELECT 'account_null', account_id FROM account_channel_map WHERE account_id IS NULL
    UNION ALL SELECT 'channel_null', account_id FROM account_channel_map WHERE channel IS NULL
    UNION ALL SELECT 'platform_null', account_id FROM account_channel_map WHERE platform IS NULL
    UNION ALL SELECT 'account_repeated', account_id FROM account_channel_map
        QUALIFY count(account_id) OVER (PARTITION BY account_id) > 1
    UNION ALL SELECT 'platform_unknown', platform FROM account_channel_map
        WHERE platform NOT IN ('meta', 'tiktok', 'google')
)
SELECT *, count(*) AS bad_rows FROM faults GROUP BY ALL
