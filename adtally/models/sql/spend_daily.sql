SELECT spend_date, channel, platform, campaign_id, campaign_name, spend_usd, data_source
FROM ${account_spend}
LEFT JOIN account_channel_map USING (account_id)
