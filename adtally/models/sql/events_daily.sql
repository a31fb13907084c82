SELECT event_at_local::DATE AS event_date, campaign_id,
    count(*) FILTER (event_type = 'install') AS installs,
    count(*) FILTER (event_type = 'trial_start') AS trials,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM ${credited_events}
GROUP BY ALL
