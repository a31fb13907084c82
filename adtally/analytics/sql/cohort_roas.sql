SELECT *, net_revenue / nullif(spend_usd, 0) AS roas
FROM (
    SELECT campaign_id, window_days, as_of, count(user_id) AS installs,
        ifnull(sum(amount_usd) FILTER (age <= window_days), 0)::DECIMAL(24, 9) AS net_revenue,
        ifnull(sum(spend_usd), 0)::DECIMAL(24, 9) AS spend_usd
    FROM (
        SELECT *, unnest([0, 7, 30]) AS window_days,
            (SELECT max(created_at_local)::DATE FROM ${billing_clean}) AS as_of
        FROM ${cohort_entries}
    )
    WHERE day + window_days <= as_of
    GROUP BY ALL
)
