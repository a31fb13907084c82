WITH entries AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM ${cohort_entries}),
cohorts AS (
    SELECT campaign_id, week_start, sum(spend_usd)::DECIMAL(24, 9) AS spend_usd,
        count(user_id) AS installs, ifnull(sum(amount_usd), 0)::DECIMAL(24, 9) AS net_revenue
    FROM entries
    GROUP BY ALL
), earned AS (
    SELECT campaign_id, week_start, age,
        sum(amount_usd) OVER (PARTITION BY campaign_id, week_start ORDER BY age) AS so_far
    FROM entries
)
SELECT cohorts.*, (min(age) FILTER (so_far >= spend_usd))::INT AS payback_day
FROM cohorts JOIN earned USING (campaign_id, week_start)
WHERE spend_usd > 0
GROUP BY ALL
