-- A row with a null key pairs with nothing, so such rows are also grouped by their side.
WITH entries AS (
    SELECT 'ours' AS side, spend_date, platform, spend_usd FROM ${spend_daily}
    UNION ALL SELECT 'truth', spend_date, platform, spend_usd FROM ${platform_totals_clean}
), sums AS (
    SELECT spend_date, platform,
        coalesce(sum(spend_usd) FILTER (side = 'ours'), 0)::DECIMAL(24, 9) AS spend_ours,
        coalesce(sum(spend_usd) FILTER (side = 'truth'), 0)::DECIMAL(24, 9) AS spend_truth
    FROM entries
    GROUP BY spend_date, platform, if(spend_date IS NULL OR platform IS NULL, side, NULL)
)
SELECT *, (spend_ours - spend_truth)::DECIMAL(24, 9) AS diff,
    abs(diff) / nullif(spend_truth, 0) AS diff_pct
FROM sums
