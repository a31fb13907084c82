WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT row_id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded
    )
    QUALIFY place = 1 OR place + 4 <= n_words
), sets AS MATERIALIZED (
    SELECT row_id, doc_id, count(shingle) AS size
    FROM worded LEFT JOIN shingles USING (row_id)
    GROUP BY ALL
), postings AS MATERIALIZED (
    FROM shingles JOIN sets USING (row_id)
), links AS MATERIALIZED (
    SELECT one.row_id, other.row_id AS partner
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.row_id, other.row_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_id AS origin, row_id FROM sets
    UNION
    SELECT origin, partner FROM reached JOIN links USING (row_id)
)
SELECT own.doc_id, own.size AS n_shingles, min(other.doc_id) AS component_id,
    count(*) AS component_size
FROM reached
JOIN sets AS own ON own.row_id = reached.origin
JOIN sets AS other ON other.row_id = reached.row_id
GROUP BY own.row_id, own.doc_id, own.size
