SELECT DISTINCT ON (event_id)
    event_id, user_id, event_type, platform, event_time_utc AS event_at_utc,
    timezone('America/New_York', event_time_utc) AS event_at_local, received_at_utc,
    nullif(regexp_extract(
        e.campaign_id,
        '(?s)^[\t-\r\x{85}\pZ]*(?:meta_|tiktok_|google_)?(.*?)(?:\.0)?[\t-\r\x{85}\pZ]*$', 1
    ), '') AS campaign_id,
    country, data_source
FROM attribution_events AS e
ORDER BY received_at_utc DESC, load_epoch DESC, user_id DESC, event_type DESC, platform DESC,
    event_time_utc DESC, e.campaign_id DESC, country DESC, load_date DESC, data_source DESC
