WITH days AS (SELECT DISTINCT snapshot_date AS day FROM account_map_snapshots), listed AS (
    SELECT DISTINCT ON (account_id, snapshot_date)
        *, json_array(account_id, channel, platform) AS entry
    FROM account_map_snapshots
    WHERE account_id IS NOT NULL
    ORDER BY channel DESC, platform DESC
), ends AS (
    SELECT *, (
        SELECT min(day) FROM days
        WHERE day > l.snapshot_date
            AND NOT EXISTS (FROM listed WHERE snapshot_date = day AND entry = l.entry)
    ) AS valid_to
    FROM listed AS l
)
SELECT account_id, channel, platform, min(snapshot_date) AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM ends
GROUP BY ALL
