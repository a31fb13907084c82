SELECT feed, max(newest_at) AS newest_at,
    (epoch_us(TIMESTAMPTZ '2026-03-16 04:30:00Z') - epoch_us(max(newest_at))) // 1000000
        AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 2 * period THEN 'error'
        WHEN age_seconds > period THEN 'warn' ELSE 'pass' END AS status
FROM ${feed_periods} LEFT JOIN ${raw_rows} USING (feed)
GROUP BY feed, period
