-- Spend, installs and revenue, each under the day of the cohort to which it belongs.
FROM (
    SELECT campaign_id, spend_date AS day, spend_usd FROM ${spend_daily}
    UNION ALL BY NAME
    SELECT campaign_id, install_date AS day, user_id FROM ${user_lifetime_value}
    UNION ALL BY NAME
    SELECT campaign_id, install_date AS day, age, amount_usd
    FROM ${credited_transactions}
    WHERE age >= 0
)
WHERE campaign_id IS NOT NULL AND day IS NOT NULL
