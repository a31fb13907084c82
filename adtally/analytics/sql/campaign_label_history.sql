WITH days AS (
    SELECT DISTINCT ON (campaign_id, spend_date)
        *, json_array(channel, platform, campaign_name) AS label
    FROM ${spend_daily}
    WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL
    ORDER BY channel DESC, platform DESC, campaign_name DESC
), ends AS (
    SELECT *, (
        SELECT min(spend_date) FROM days
        WHERE campaign_id = d.campaign_id AND spend_date > d.spend_date AND label <> d.label
    ) AS valid_to
    FROM days AS d
)
SELECT campaign_id, (rank() OVER (PARTITION BY campaign_id ORDER BY valid_to))::INT AS version,
    channel, platform, campaign_name, min(spend_date) AS valid_from, valid_to
FROM ends
GROUP BY campaign_id, channel, platform, campaign_name, valid_to
