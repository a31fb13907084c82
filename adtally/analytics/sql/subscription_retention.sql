WITH billing AS MATERIALIZED ${billing_clean}, charges AS (
    FROM ${subscription_chains} JOIN billing USING (transaction_id)
    WHERE status = 'complete' AND type = 'charge'
), roots AS (
    SELECT user_id, created_at_local::DATE AS started,
        count(*) OVER (PARTITION BY root_transaction_id) AS n_charges,
        (SELECT max(created_at_local::DATE) FROM billing) AS as_of
    FROM charges
    QUALIFY depth = 0
), due AS (
    SELECT *, unnest(generate_series(2, (as_of - started) // 31 + 1))::INT AS charge_number
    FROM roots JOIN ${first_touch} USING (user_id)
)
SELECT channel, charge_number, as_of, count(*) AS subscriptions,
    count(*) FILTER (n_charges >= charge_number) AS retained, retained / subscriptions AS retention
FROM due
LEFT JOIN ${campaign_channel_map} ON campaign_id = ifnull(first_touch_campaign_id, '(organic)')
GROUP BY channel, charge_number, as_of
