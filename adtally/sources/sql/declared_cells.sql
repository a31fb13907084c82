-- The cells as a declared schema sees them: only its own structs are opened, and may be null.
SELECT * EXCLUDE (structs)
FROM (
    SELECT *, if(file_path LIKE 'source=meta/%', ['campaign', 'metrics'], []) AS structs
    FROM ${landed_cells}
)
WHERE (parent = '' OR list_contains(structs, parent))
    AND NOT (list_contains(structs, name) AND (is_object OR text IS NULL))
