WITH gaps AS (
    SELECT platform, spend_date, sum(spend_usd) AS amount
    FROM ${platform_totals_clean} ANTI JOIN ${spend_daily} USING (platform, spend_date)
    WHERE platform IS NOT NULL AND spend_date IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
), starts AS (
    SELECT platform, spend_date AS gap_start
    FROM gaps AS g
    WHERE NOT EXISTS (FROM gaps WHERE platform = g.platform AND spend_date = g.spend_date - 1)
)
SELECT gaps.platform, gap_start, max(spend_date) AS gap_end, count(*)::INT AS gap_days,
    sum(amount)::DECIMAL(24, 9) AS missing_usd
FROM gaps ASOF JOIN starts ON gaps.platform = starts.platform AND spend_date >= gap_start
GROUP BY ALL
