WITH checks AS (
    SELECT day::DATE AS check_date, timezone('America/New_York', day + INTERVAL 30 MINUTE) AS run_at
    FROM generate_series(TIMESTAMP '2025-10-21', TIMESTAMP '2026-03-16', INTERVAL 1 DAY) AS d(day)
), loads AS (
    SELECT feed, period, load_epoch, max(newest_at) AS newest
    FROM ${feed_periods} LEFT JOIN ${raw_rows} USING (feed)
    GROUP BY ALL
), verdicts AS (
    SELECT feed, check_date, max(newest) FILTER (load_epoch <= epoch(run_at)) AS newest_at,
        (epoch_us(run_at) - epoch_us(newest_at)) // 1000000 AS age_seconds,
        CASE WHEN age_seconds IS NULL OR age_seconds > 2 * period THEN 'error'
            WHEN age_seconds > period THEN 'warn' ELSE 'pass' END AS status
    FROM checks, loads
    GROUP BY feed, period, check_date, run_at
)
SELECT *, avg((status = 'error')::INT) OVER (PARTITION BY feed ORDER BY check_date ROWS 6 PRECEDING)
    AS error_share_7d
FROM verdicts
