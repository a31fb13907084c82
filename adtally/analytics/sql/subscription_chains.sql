WITH RECURSIVE links AS (
    SELECT transaction_id, nullif(original_transaction_id, transaction_id) AS parent
    FROM ${billing_clean}
    WHERE transaction_id IS NOT NULL
), rooted AS (
    SELECT transaction_id, transaction_id AS root_transaction_id, 0 AS depth,
        if(parent IS NULL, 'complete', 'broken') AS status
    FROM links AS l
    WHERE NOT EXISTS (FROM links WHERE transaction_id = l.parent)
    UNION ALL
    SELECT links.transaction_id, root_transaction_id, depth + 1, status
    FROM rooted JOIN links ON parent = rooted.transaction_id
)
SELECT transaction_id, root_transaction_id, depth, ifnull(status, 'cycle') AS status
FROM links LEFT JOIN rooted USING (transaction_id)
