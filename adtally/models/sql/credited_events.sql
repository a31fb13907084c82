-- Every event that the funnel counts, under its user's first-touch campaign.
WITH touches AS ${first_touch}
SELECT first_touch_campaign_id AS campaign_id, event_type, event_at_utc, event_at_local
FROM ${events_clean} JOIN touches USING (user_id)
WHERE event_type = 'trial_start' OR event_type = 'purchase'
UNION ALL
SELECT first_touch_campaign_id, 'install', first_install_at_utc, first_install_at_local
FROM touches
