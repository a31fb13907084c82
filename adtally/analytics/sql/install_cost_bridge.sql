WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week, channel, campaign_id,
        sum(spend_usd) AS spend, sum(installs) AS installs
    FROM ${marketing_performance_daily}
    WHERE date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT ifnull(b.week, a.week + 7) AS week_start, ifnull(b.channel, a.channel) AS channel,
        ifnull(a.spend, 0) AS old_spend, ifnull(a.installs, 0) AS old_installs,
        ifnull(b.spend, 0) AS new_spend, ifnull(b.installs, 0) AS new_installs
    FROM weeks AS a
    FULL JOIN weeks AS b ON b.week = a.week + 7 AND b.channel IS NOT DISTINCT FROM a.channel
        AND b.campaign_id IS NOT DISTINCT FROM a.campaign_id
), shares AS (
    SELECT *, sum(old_installs) OVER whole AS old_total, sum(new_installs) OVER whole AS new_total,
        sum(old_spend) OVER whole / old_total AS previous_cost,
        sum(new_spend) OVER whole / new_total AS cost,
        old_installs / old_total AS old_share, new_installs / new_total AS new_share,
        old_spend / old_installs AS old_price, new_spend / new_installs AS new_price,
        old_installs > 0 AND new_installs > 0 AS goes_on
    FROM pairs
    WINDOW whole AS (PARTITION BY week_start, channel)
)
SELECT week_start, channel, previous_cost, cost,
    sum(if(goes_on, (new_price - old_price) * (old_share + new_share) / 2, 0)) AS price_effect,
    sum(if(goes_on, (new_share - old_share) * ((old_price + new_price) / 2 - previous_cost), 0))
        AS mix_effect,
    sum(if(goes_on, 0, new_spend / new_total - old_spend / old_total
        - (new_share - old_share) * previous_cost)) AS turnover_effect
FROM shares
WHERE old_total > 0 AND new_total > 0
GROUP BY week_start, channel, previous_cost, cost
HAVING sum(old_spend) != 0 OR sum(new_spend) != 0
