WITH names AS (
    SELECT campaign_id, campaign_name, min(spend_date) AS first_date, max(spend_date) AS last_date,
        count(DISTINCT spend_date) AS days_used
    FROM ${spend_daily}
    WHERE campaign_name IS NOT NULL
    GROUP BY ALL
)
SELECT names.*, ifnull(names.campaign_name = now.campaign_name, false) AS is_current
FROM names LEFT JOIN ${campaign_channel_map} AS now USING (campaign_id)
WHERE campaign_id IN (SELECT campaign_id FROM names GROUP BY 1 HAVING count(*) > 1)
