WITH sides AS (
    SELECT side, date, channel, campaign_id, max(campaign_name) AS campaign_name,
        sum(COLUMNS('^(spend_usd|installs|trials|purchases|.*_revenue|refund_amount)$'))
    FROM (
        SELECT 'before' AS side, * FROM ${earlier_report}
        UNION ALL SELECT 'after', * FROM ${marketing_performance_daily}
    )
    GROUP BY ALL
)
SELECT ifnull(a.date, b.date) AS date, ifnull(a.channel, b.channel) AS channel,
    ifnull(a.campaign_id, b.campaign_id) AS campaign_id,
    CASE WHEN b.side IS NULL THEN 'added' WHEN a.side IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    CASE WHEN outcome = 'changed' THEN concat_ws(',',
        if(a.campaign_name IS DISTINCT FROM b.campaign_name, 'campaign_name', NULL),
        if(a.spend_usd <> b.spend_usd, 'spend_usd', NULL),
        if(a.installs <> b.installs, 'installs', NULL),
        if(a.trials <> b.trials, 'trials', NULL),
        if(a.purchases <> b.purchases, 'purchases', NULL),
        if(a.gross_revenue <> b.gross_revenue, 'gross_revenue', NULL),
        if(a.refund_amount <> b.refund_amount, 'refund_amount', NULL),
        if(a.net_revenue <> b.net_revenue, 'net_revenue', NULL)
    ) END AS changed_columns,
    (ifnull(a.spend_usd, 0) - ifnull(b.spend_usd, 0))::DECIMAL(24, 9) AS spend_delta,
    (ifnull(a.installs, 0) - ifnull(b.installs, 0))::BIGINT AS installs_delta,
    (ifnull(a.net_revenue, 0) - ifnull(b.net_revenue, 0))::DECIMAL(24, 9) AS net_revenue_delta
FROM (FROM sides WHERE side = 'before') AS b
FULL JOIN (FROM sides WHERE side = 'after') AS a
    ON a.date IS NOT DISTINCT FROM b.date AND a.channel IS NOT DISTINCT FROM b.channel
    AND a.campaign_id IS NOT DISTINCT FROM b.campaign_id
WHERE changed_columns IS DISTINCT FROM ''
