WITH loaded AS (SELECT feed, load_date, count(*) AS n FROM ${raw_rows} GROUP BY ALL), days AS (
    SELECT feed,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded
    GROUP BY feed
), volumes AS (
    SELECT feed, load_date, ifnull(n, 0) AS row_count,
        row_count - lag(row_count) OVER by_day AS row_delta,
        CASE WHEN row_number() OVER by_day > 7 THEN
            avg(row_count) OVER (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        END AS baseline
    FROM days LEFT JOIN loaded USING (feed, load_date)
    WINDOW by_day AS (PARTITION BY feed ORDER BY load_date)
)
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'drop' WHEN row_count > 2 * baseline THEN 'surge'
    ELSE 'ok' END AS status
FROM volumes
