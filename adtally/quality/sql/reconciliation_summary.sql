SELECT platform, sum(COLUMNS(['spend_ours', 'spend_truth', 'diff']))::DECIMAL(24, 9),
    count(*) AS days_checked,
    count(*) FILTER (spend_truth > 0 AND 200 * abs(diff) > spend_truth) AS days_in_breach,
    count(*) - count(diff_pct) AS days_unverified,
    max(diff_pct) AS worst_diff_pct
FROM ${spend_reconciliation}
GROUP BY platform
