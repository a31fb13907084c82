WITH firsts AS (
    WITH meta_spend_export AS (
        FROM meta_spend_export
        QUALIFY load_epoch = min(load_epoch) OVER (PARTITION BY date, campaign.id)
    ), google_ads_spend AS (
        FROM google_ads_spend
        QUALIFY load_epoch = min(load_epoch) OVER (PARTITION BY date, campaign_id)
    )
    SELECT json_array('meta', spend_date, campaign_id) AS key, spend_usd AS first_usd
    FROM ${meta_spend_clean}
    UNION ALL
    SELECT json_array('google', spend_date, campaign_id), spend_usd FROM ${google_spend_clean}
), load_counts AS (
    SELECT json_array('meta', date, campaign.id) AS key, count(DISTINCT load_epoch) AS loads
    FROM meta_spend_export GROUP BY 1
    UNION ALL
    SELECT json_array('google', date, campaign_id), count(DISTINCT load_epoch)
    FROM google_ads_spend GROUP BY 1
)
SELECT ad_feed, spend_date, campaign_id, first_usd, spend_usd AS final_usd,
    (ifnull(spend_usd, 0) - ifnull(first_usd, 0))::DECIMAL(24, 9) AS change_usd, loads
FROM firsts
JOIN load_counts USING (key)
JOIN ${account_spend} ON key = json_array(ad_feed, spend_date, campaign_id)
WHERE first_usd IS DISTINCT FROM spend_usd
