WITH rates AS (FROM ${forex_rates_clean} WHERE usd_rate IS NOT NULL), unpriced AS (
    SELECT spend_date, currency, count(*) AS spend_rows,
        ifnull(sum(spend_native), 0)::DECIMAL(24, 9) AS spend_native
    FROM ${tiktok_spend_daily} AS d
    WHERE currency IS DISTINCT FROM 'USD'
        AND NOT EXISTS (FROM rates WHERE currency = d.currency AND rate_date = d.spend_date)
    GROUP BY ALL
)
SELECT DISTINCT ON (spend_date, u.currency) u.*, rate_date AS last_rate_date, usd_rate AS last_rate,
    round(spend_native * usd_rate, 9)::DECIMAL(24, 9) AS estimated_usd
FROM unpriced AS u
LEFT JOIN rates ON rates.currency = u.currency AND rate_date < spend_date
ORDER BY rate_date DESC
