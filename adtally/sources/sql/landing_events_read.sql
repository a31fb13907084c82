SELECT record['event_id'] AS event_id, record['user_id'] AS user_id,
    record['event_type'] AS event_type, record['platform'] AS platform,
    record['event_time_utc']::TIMESTAMPTZ AS event_time_utc,
    record['received_at_utc']::TIMESTAMPTZ AS received_at_utc,
    record['campaign_id'] AS campaign_id, record['country'] AS country,
    load_date, load_epoch, data_source
FROM ${judged_records}
WHERE feed = 'attribution_events' AND verdict = 'accepted'
