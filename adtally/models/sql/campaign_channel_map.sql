(
    SELECT DISTINCT ON (campaign_id) campaign_id, channel, platform, campaign_name
    FROM ${spend_daily}
    WHERE campaign_id <> '(organic)'
    ORDER BY spend_date DESC, channel DESC, platform DESC, campaign_name DESC
)
UNION ALL VALUES ('(organic)', 'Organic', NULL, NULL)
