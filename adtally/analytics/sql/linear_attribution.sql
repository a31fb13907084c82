WITH installs AS MATERIALIZED (
    SELECT user_id, event_at_local::DATE AS day, channel
    FROM ${events_clean} AS e
    LEFT JOIN ${campaign_channel_map} AS c ON c.campaign_id = ifnull(e.campaign_id, '(organic)')
    WHERE event_type = 'install' AND user_id IS NOT NULL AND event_at_local IS NOT NULL
), entries AS (
    SELECT channel, 1 AS n, 0 AS credit FROM installs
    UNION ALL
    SELECT channel, 0, amount_usd / count(*) OVER (PARTITION BY transaction_id)
    FROM ${billing_clean} AS b
    JOIN installs AS i ON i.user_id = b.user_id AND i.day <= b.created_at_local::DATE
)
SELECT channel, sum(n)::BIGINT AS installs, sum(credit) AS credited_revenue,
    sum(credit) / sum(n) AS revenue_per_install
FROM entries
GROUP BY channel
