SELECT ad_feed, account_id, reason, count(*) AS spend_rows,
    ifnull(sum(spend_usd), 0)::DECIMAL(24, 9) AS spend_usd,
    min(spend_date) AS first_date, max(spend_date) AS last_date
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM account_channel_map WHERE account_id = s.account_id) THEN 'not_in_map'
        WHEN EXISTS (FROM account_channel_map WHERE account_id = s.account_id AND channel IS NULL)
            THEN 'no_channel'
    END AS reason
    FROM ${account_spend} AS s
)
WHERE reason IS NOT NULL
GROUP BY ALL
