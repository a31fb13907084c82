SELECT DISTINCT ON (user_id)
    user_id, campaign_id AS first_touch_campaign_id, platform AS first_touch_platform,
    event_at_utc AS first_install_at_utc, event_at_local AS first_install_at_local, data_source
FROM ${events_clean}
WHERE event_type = 'install'
ORDER BY event_at_utc NULLS FIRST, event_id NULLS FIRST
