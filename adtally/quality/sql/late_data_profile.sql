SELECT feed, days_late, count(*) AS records, max(share) AS cumulative_share
FROM (
    SELECT feed, (min(load_date) - day)::INT AS days_late,
        cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS share
    FROM ${raw_rows}
    WHERE day IS NOT NULL AND feed NOT IN ('forex_rates', 'platform_daily_totals')
    GROUP BY feed, content, day
)
GROUP BY ALL
