WITH all_files AS ${landed_files}, files AS (FROM all_files WHERE is_declared),
records AS (FROM ${landed_records} JOIN files USING (file_path)),
faults (file_path, column_name, rule) AS (
    SELECT file_path, NULL, 'unknown_version' FROM all_files WHERE NOT is_declared
    UNION ALL
    SELECT file_path, NULL, 'malformed' FROM records WHERE cells IS NULL
    UNION ALL
    SELECT file_path, due, 'missing_column'
    FROM (SELECT file_path, cells, unnest(map_keys(columns)) AS due FROM records)
    WHERE NOT list_contains([cell.name FOR cell IN cells], due)
    UNION ALL
    SELECT file_path, name, CASE
        WHEN columns[name] IS NULL THEN 'unexpected_column'
        WHEN text IS NULL THEN if(list_contains(business_key, name), 'null_key', NULL)
        WHEN NOT list_contains(fits, columns[name]) THEN 'bad_type'
        WHEN name = 'event_type' AND text NOT IN ('install', 'trial_start', 'purchase')
            OR name = 'type' AND text NOT IN ('charge', 'refund')
            OR feed = 'platform_daily_totals' AND name = 'platform'
                AND text NOT IN ('meta', 'tiktok', 'google')
            THEN 'not_allowed'
    END
    FROM ${declared_cells} JOIN files USING (file_path)
)
SELECT *, count(*) AS violations FROM faults WHERE rule IS NOT NULL GROUP BY ALL
