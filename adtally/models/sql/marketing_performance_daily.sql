WITH aligned AS (
    SELECT coalesce(s.spend_date, e.event_date, r.transaction_date) AS date,
        coalesce(s.campaign_id, e.key, r.key) AS key,
        ifnull(COLUMNS('^(spend_usd|installs|trials|purchases|.*_revenue|refund_amount)$'), 0)
    FROM ${spend_daily} AS s
    FULL JOIN (SELECT *, ifnull(campaign_id, '(organic)') AS key FROM ${events_daily}) AS e
        ON e.event_date = s.spend_date AND e.key = s.campaign_id
    FULL JOIN (SELECT *, ifnull(campaign_id, '(organic)') AS key FROM ${revenue_daily}) AS r
        ON r.transaction_date = ifnull(s.spend_date, e.event_date)
        AND r.key = ifnull(s.campaign_id, e.key)
)
SELECT date, channel, platform, nullif(key, '(organic)') AS campaign_id, campaign_name,
    aligned.* EXCLUDE (date, key),
    spend_usd / nullif(purchases, 0) AS cac, net_revenue / nullif(spend_usd, 0) AS roas
FROM aligned
LEFT JOIN ${campaign_channel_map} AS labels ON labels.campaign_id = key
