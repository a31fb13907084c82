SELECT file_path AS data_source, f.feed, f.load_date, f.load_epoch,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'mistyped') AS mistyped
FROM ${landed_files} AS f
LEFT JOIN ${judged_records} AS r ON r.data_source = file_path
WHERE is_declared
GROUP BY 1, 2, 3, 4
