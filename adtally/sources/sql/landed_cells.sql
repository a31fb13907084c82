-- Every value of the well-formed records, with the types as which it can be read.
SELECT *, [
    if(regexp_full_match(text, '-?\d+'), 'integer', NULL),
    if(regexp_full_match(text, '-?\d+(\.\d+)?'), 'decimal', NULL),
    if(strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text, 'date', NULL),
    if(strftime(try_strptime(text, '%xT%XZ'), '%xT%XZ') = text, 'timestamp', NULL),
    'string'
] AS fits
FROM (SELECT file_path, line_no, unnest(cells, recursive := true) FROM ${landed_records})
