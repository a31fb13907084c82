-- Every record of the landed files with its cells, which are null if it is malformed.
-- Objects are cells too, as are their members.
WITH lines AS (
    SELECT *, file_path LIKE '%.csv' AS is_csv,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*)?)*') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] END AS fields,
        CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN
            regexp_replace(line_text, '"((?:[^"\\]|\\.)*)"|(-?\d[\d.eE+-]*)', '"\1\2"', 'g')
        END AS document
    FROM landing_lines
    WHERE line_text <> ''
), members AS (
    SELECT file_path, line_no,
        list({
            name: replace(fullkey[3:], '"', ''), text: value ->> '$', is_object: type = 'OBJECT',
            parent: replace(path[3:], '"', '')
        }) AS cells
    FROM lines, json_tree(document)
    WHERE fullkey <> '$' AND fullkey NOT LIKE '%[%'
    GROUP BY ALL
)
SELECT l.file_path, l.line_no,
    CASE WHEN len(l.fields) = len(h.fields) THEN
        [
            {name: pair[1], text: nullif(pair[2], ''), is_object: false, parent: ''}
            FOR pair IN list_zip(h.fields, l.fields)
        ]
    END AS cells
FROM lines AS l
LEFT JOIN lines AS h ON h.file_path = l.file_path AND h.line_no = 1
WHERE l.is_csv AND l.line_no <> 1
UNION ALL
SELECT file_path, line_no, CASE WHEN document IS NOT NULL THEN ifnull(cells, []) END
FROM lines LEFT JOIN members USING (file_path, line_no)
WHERE NOT is_csv
