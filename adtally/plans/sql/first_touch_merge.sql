WITH old AS (
    WITH attribution_events AS (FROM attribution_events WHERE load_date <= '2026-02-20')
    SELECT *, true AS present FROM ${first_touch}
), new AS (SELECT *, true AS present FROM ${first_touch})
SELECT ifnull(old.user_id, new.user_id) AS user_id,
    CASE WHEN old.present IS NULL THEN 'inserted' WHEN new.present IS NULL THEN 'deleted'
        ELSE 'updated' END AS outcome,
    old.first_touch_campaign_id AS old_campaign_id, new.first_touch_campaign_id AS new_campaign_id,
    old.first_install_at_utc AS old_install_at_utc, new.first_install_at_utc AS new_install_at_utc
FROM old FULL JOIN new ON old.user_id IS NOT DISTINCT FROM new.user_id
WHERE outcome <> 'updated' OR old_campaign_id IS DISTINCT FROM new_campaign_id
    OR old_install_at_utc IS DISTINCT FROM new_install_at_utc
