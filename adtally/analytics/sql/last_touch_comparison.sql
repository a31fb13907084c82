WITH installs AS (
    SELECT DISTINCT ON (user_id, event_at_utc) user_id, event_at_utc,
        ifnull(campaign_id, '(organic)') AS touch
    FROM ${events_clean}
    WHERE event_type = 'install' AND event_at_utc IS NOT NULL
    ORDER BY event_id NULLS FIRST
), channels AS ${campaign_channel_map}
SELECT f.channel AS first_channel, l.channel AS last_channel, count(*) AS transactions,
    ifnull(sum(amount_usd), 0)::DECIMAL(24, 9) AS net_revenue
FROM ${credited_transactions} AS t
ASOF LEFT JOIN installs AS i ON i.user_id = t.user_id AND created_at_utc >= event_at_utc
LEFT JOIN channels AS f ON f.campaign_id = ifnull(t.campaign_id, '(organic)')
LEFT JOIN channels AS l ON l.campaign_id = coalesce(touch, t.campaign_id, '(organic)')
GROUP BY ALL
