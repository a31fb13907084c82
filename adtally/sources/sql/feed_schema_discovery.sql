WITH cells AS (
    FROM ${landed_cells} WHERE NOT is_object
    UNION ALL BY NAME
    SELECT file_path, trim(unnest(string_split(line_text, ',')), '"') AS name
    FROM landing_lines
    WHERE line_no = 1 AND file_path LIKE '%.csv'
)
SELECT file_path, name AS column_name,
    CASE count(text)
        WHEN 0 THEN 'unknown'
        WHEN count(fits[1]) THEN 'integer'
        WHEN count(fits[2]) THEN 'decimal'
        WHEN count(fits[3]) THEN 'date'
        WHEN count(fits[4]) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled
FROM cells
GROUP BY file_path, name
