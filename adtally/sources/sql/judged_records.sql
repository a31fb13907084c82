-- Every record of a declared feed version, with its verdict and its values by name.
WITH files AS (FROM ${landed_files} WHERE is_declared), readings AS (
    SELECT file_path, line_no, map_from_entries(list((name, text))) AS record,
        bool_or(text IS NOT NULL AND NOT list_contains(fits, columns[name])) AS is_mistyped
    FROM ${declared_cells} JOIN files USING (file_path)
    GROUP BY ALL
)
SELECT feed, record, load_date, load_epoch, file_path AS data_source,
    CASE WHEN cells IS NULL THEN 'malformed' WHEN is_mistyped THEN 'mistyped' ELSE 'accepted' END
        AS verdict
FROM ${landed_records}
JOIN files USING (file_path)
LEFT JOIN readings USING (file_path, line_no)
