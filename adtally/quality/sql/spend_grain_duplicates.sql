SELECT spend_date, campaign_id, count(*) AS spend_rows, count(DISTINCT platform) AS platforms,
    count(DISTINCT channel) AS channels, ifnull(sum(spend_usd), 0)::DECIMAL(24, 9) AS spend_usd
FROM ${spend_daily}
WHERE spend_date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
