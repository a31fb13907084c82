WITH known AS (
    SELECT campaign.id FROM meta_spend_export
    UNION SELECT campaign_id FROM google_ads_spend
    UNION SELECT campaign_id FROM tiktok_spend_hourly
), steps AS (
    SELECT campaign_id AS raw_id,
        regexp_replace(raw_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
        regexp_replace(trimmed, '^(meta_|tiktok_|google_)', '') AS bare,
        if(bare LIKE '%.0', bare[:-3], bare) AS whole
    FROM attribution_events
)
SELECT raw_id IS DISTINCT FROM trimmed AS had_space, trimmed IS DISTINCT FROM bare AS had_prefix,
    bare IS DISTINCT FROM whole AS had_float_tail, ifnull(whole, '') = '' AS is_organic,
    count(*) AS raw_rows,
    count(*) FILTER (raw_id IN (FROM known)) AS matched_before,
    count(*) FILTER (nullif(whole, '') IN (FROM known)) AS matched_after
FROM steps
GROUP BY 1, 2, 3, 4
