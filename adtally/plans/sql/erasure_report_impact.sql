WITH remaining AS (
    WITH attribution_events AS (FROM attribution_events ANTI JOIN erasure_requests USING (user_id)),
    billing_transactions AS (FROM billing_transactions ANTI JOIN erasure_requests USING (user_id))
    FROM ${daily_totals}
)
SELECT date, campaign_id, sum(weight * installs)::BIGINT AS installs_lost,
    sum(weight * trials)::BIGINT AS trials_lost, sum(weight * purchases)::BIGINT AS purchases_lost,
    sum(weight * net_revenue)::DECIMAL(24, 9) AS net_revenue_lost
FROM (SELECT 1 AS weight, * FROM ${daily_totals} UNION ALL SELECT -1, * FROM remaining)
GROUP BY date, campaign_id
HAVING installs_lost <> 0 OR trials_lost <> 0 OR purchases_lost <> 0 OR net_revenue_lost <> 0
