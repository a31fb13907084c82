WITH series AS (
    SELECT date, channel, unnest(['spend_usd', 'installs', 'net_revenue']) AS metric,
        unnest([sum(spend_usd), sum(installs)::BIGINT, sum(net_revenue)])::DECIMAL(24, 9)
            AS metric_value
    FROM ${marketing_performance_daily}
    GROUP BY date, channel
)
SELECT s.*, avg(b.metric_value) AS baseline_mean, stddev_samp(b.metric_value) AS baseline_stddev,
    (s.metric_value - baseline_mean) / baseline_stddev AS z_score
FROM series AS s
JOIN series AS b ON b.channel IS NOT DISTINCT FROM s.channel AND b.metric = s.metric
    AND s.date - b.date BETWEEN 1 AND 28
GROUP BY s.date, s.channel, s.metric, s.metric_value
HAVING count(*) >= 14 AND count(DISTINCT b.metric_value) > 1 AND abs(z_score) > 3
