WITH days AS (
    SELECT campaign_id, spend_date AS event_date, sum(spend_usd) AS spent
    FROM ${spend_daily}
    WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL
    GROUP BY ALL
    HAVING spent > 0
), points AS (
    SELECT campaign_id, spent, ln(spent) AS x, ln(1 + ifnull(installs, 0)) AS y
    FROM days LEFT JOIN ${events_daily} USING (campaign_id, event_date)
)
SELECT campaign_id, count(*) AS points, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY campaign_id
HAVING count(*) >= 14 AND count(DISTINCT spent) > 1
