FROM ${spend_reconciliation}
WHERE spend_truth > 0 AND 200 * abs(diff) > spend_truth
