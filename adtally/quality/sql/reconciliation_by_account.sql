WITH spend AS MATERIALIZED ${account_spend}, accounts AS (
    SELECT spend_date, platform, account_id, ifnull(sum(ours), 0)::DECIMAL(24, 9) AS spend_ours,
        sum(truth)::DECIMAL(24, 9) AS spend_truth,
        (spend_ours - ifnull(spend_truth, 0))::DECIMAL(24, 9) AS diff,
        CASE WHEN bool_or(NOT is_listed) THEN 'unmapped_account'
            WHEN count(is_listed) > 0 AND count(ad_feed) = 0 THEN 'mapped_to_other_platform'
            WHEN bool_or(ad_feed <> platform) THEN 'mapped_from_other_platform'
            WHEN count(ad_feed) > count(is_listed) THEN 'mapped_twice'
            WHEN spend_truth IS NULL THEN 'missing_total'
            WHEN count(is_listed) = 0 THEN 'missing_feed_day'
            WHEN bool_or(is_unpriced) THEN 'missing_amount'
            ELSE 'amount_differs'
        END AS reason
    FROM (
        SELECT spend_date, ad_feed AS platform, account_id, spend_usd IS NULL AS is_unpriced,
            EXISTS (FROM account_channel_map WHERE account_id = spend.account_id) AS is_listed
        FROM spend
        UNION ALL BY NAME
        SELECT spend_date, platform, account_id, ad_feed, spend_usd AS ours
        FROM spend JOIN account_channel_map USING (account_id)
        UNION ALL BY NAME
        SELECT spend_date, platform, account_id, spend_usd AS truth FROM ${platform_totals_clean}
    )
    WHERE spend_date IS NOT NULL AND platform IS NOT NULL
    GROUP BY spend_date, platform, account_id
)
SELECT accounts.*, gate.diff IS NOT NULL AS in_gate_breach
FROM accounts LEFT JOIN ${reconciliation_gate} AS gate USING (spend_date, platform)
WHERE 200 * abs(accounts.diff) > ifnull(accounts.spend_truth, 0)
    AND abs(accounts.diff) > if(in_gate_breach, 0, 0.01)
