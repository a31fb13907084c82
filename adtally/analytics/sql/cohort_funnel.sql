WITH events AS ${events_clean}, users AS (
    SELECT *, (
        SELECT min(event_at_utc) FROM events
        WHERE user_id = t.user_id AND event_type = 'trial_start'
            AND event_at_utc >= first_install_at_utc
    ) AS trial_at, (
        SELECT max(event_at_utc) FROM events WHERE user_id = t.user_id AND event_type = 'purchase'
    ) AS purchase_at
    FROM ${first_touch} AS t
    WHERE user_id IS NOT NULL AND first_install_at_utc IS NOT NULL
)
SELECT date_trunc('week', first_install_at_local)::DATE AS week_start, channel,
    first_touch_platform AS device, count(*) AS installs, count(trial_at) AS trial_users,
    count(*) FILTER (purchase_at >= first_install_at_utc) AS buyers,
    count(*) FILTER (purchase_at >= trial_at) AS trial_buyers,
    trial_users / installs AS trial_rate, trial_buyers / nullif(trial_users, 0) AS trial_to_paid
FROM users
LEFT JOIN ${campaign_channel_map} ON campaign_id = ifnull(first_touch_campaign_id, '(organic)')
GROUP BY 1, 2, 3
