SELECT r.* REPLACE (
    if(version IS NULL, r.channel, h.channel) AS channel,
    if(version IS NULL, r.platform, h.platform) AS platform,
    if(version IS NULL, r.campaign_name, h.campaign_name) AS campaign_name
)
FROM ${marketing_performance_daily} AS r
LEFT JOIN ${campaign_label_history} AS h ON h.campaign_id = r.campaign_id
    AND date >= if(version = 1, '-infinity', valid_from) AND date < ifnull(valid_to, 'infinity')
