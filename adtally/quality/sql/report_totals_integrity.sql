WITH report AS ${marketing_performance_daily}, totals (measure, reported, given) AS (
    SELECT 'spend_usd', sum(spend_usd), (SELECT sum(spend_usd) FROM ${spend_daily}) FROM report
    UNION ALL
    SELECT 'installs', sum(installs)::BIGINT, (SELECT sum(installs)::BIGINT FROM ${events_daily})
    FROM report
    UNION ALL
    SELECT 'net_revenue', sum(net_revenue), (SELECT sum(net_revenue) FROM ${revenue_daily})
    FROM report
)
SELECT measure, ifnull(reported, 0)::DECIMAL(24, 9) AS report_total,
    ifnull(given, 0)::DECIMAL(24, 9) AS input_total,
    (report_total - input_total)::DECIMAL(24, 9) AS difference,
    if(difference = 0, 'pass', 'fail') AS status
FROM totals
