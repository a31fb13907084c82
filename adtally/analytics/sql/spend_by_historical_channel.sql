SELECT spend_date, channel, platform, count(*) AS spend_rows,
    ifnull(sum(spend_usd), 0)::DECIMAL(24, 9) AS spend_usd
FROM ${account_spend} AS s
LEFT JOIN ${account_map_history} AS h ON h.account_id = s.account_id
    AND valid_from <= spend_date AND spend_date < ifnull(valid_to, 'infinity')
GROUP BY ALL
