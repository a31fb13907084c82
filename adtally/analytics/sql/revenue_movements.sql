WITH payers AS (
    SELECT user_id, ifnull(campaign_id, '(organic)') AS campaign_id,
        date_trunc('month', created_at_local)::DATE AS month, sum(charged) AS paid
    FROM ${credited_transactions}
    WHERE created_at_local IS NOT NULL
    GROUP BY ALL
    HAVING sum(charged) > 0
), pairs AS (
    SELECT user_id, campaign_id, month, paid, before,
        month = min(month) OVER (PARTITION BY user_id) AS is_first
    FROM payers
    FULL JOIN (
        SELECT user_id, campaign_id, (month + INTERVAL 1 MONTH)::DATE AS month, paid AS before
        FROM payers
    ) USING (user_id, month, campaign_id)
)
SELECT month AS month_start, channel,
    CASE WHEN is_first THEN 'new' WHEN paid IS NULL THEN 'churned'
        WHEN before IS NULL THEN 'reactivated' WHEN paid > before THEN 'expanded'
        WHEN paid < before THEN 'contracted' ELSE 'steady' END AS movement,
    count(*) AS users, sum(ifnull(paid, 0) - ifnull(before, 0))::DECIMAL(24, 9) AS change_usd
FROM pairs
LEFT JOIN ${campaign_channel_map} USING (campaign_id)
WHERE month < (SELECT date_trunc('month', max(created_at_local)) FROM ${billing_clean})
GROUP BY ALL
