SELECT user_id, first_touch_campaign_id AS campaign_id,
    first_install_at_local::DATE AS install_date,
    ifnull(sum(amount_usd) FILTER (age = 0), 0)::DECIMAL(24, 9) AS revenue_d0,
    ifnull(sum(amount_usd) FILTER (age BETWEEN 0 AND 7), 0)::DECIMAL(24, 9) AS revenue_d7,
    ifnull(sum(amount_usd) FILTER (age BETWEEN 0 AND 30), 0)::DECIMAL(24, 9) AS revenue_d30,
    ifnull(sum(amount_usd), 0)::DECIMAL(24, 9) AS revenue_total,
    count(*) FILTER (type = 'charge') AS charges,
    min(created_at_utc) FILTER (type = 'charge') AS first_charge_at_utc
FROM ${first_touch} LEFT JOIN ${credited_transactions} USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
