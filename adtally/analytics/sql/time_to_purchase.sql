WITH events AS ${events_clean}, users AS (
    SELECT channel, first_install_at_local::DATE AS installed, (
        SELECT min(event_at_local::DATE) FROM events
        WHERE user_id = t.user_id AND event_type = 'purchase'
            AND event_at_local::DATE >= t.first_install_at_local::DATE
    ) AS bought, (SELECT max(event_at_local)::DATE FROM events) AS last_day
    FROM ${first_touch} AS t
    LEFT JOIN ${campaign_channel_map} ON campaign_id = ifnull(first_touch_campaign_id, '(organic)')
    WHERE user_id IS NOT NULL AND first_install_at_local IS NOT NULL
), steps AS (
    SELECT channel, (bought - installed)::INT AS age_days, count(*) AS buyers
    FROM users WHERE bought IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT channel, age_days, (
        SELECT count(*) FROM users
        WHERE channel IS NOT DISTINCT FROM s.channel
            AND ifnull(bought, last_day) - installed >= s.age_days
    ) AS prospects, buyers
    FROM steps AS s
)
SELECT *, 1 - product(1 - buyers / prospects) OVER (PARTITION BY channel ORDER BY age_days)
    AS converted_share
FROM risks
