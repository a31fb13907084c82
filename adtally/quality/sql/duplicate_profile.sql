SELECT feed, count(content) AS raw_rows, count(DISTINCT key) AS distinct_keys,
    count(content) - count(DISTINCT content) AS exact_copies,
    count(DISTINCT content) - count(DISTINCT key) AS restatements,
    count(DISTINCT key) FILTER (content > least_content) AS restated_keys
FROM ${feed_periods}
LEFT JOIN (SELECT *, min(content) OVER (PARTITION BY feed, key) AS least_content FROM ${raw_rows})
    USING (feed)
GROUP BY feed
