SELECT *, 'over_tolerance' AS reason FROM ${reconciliation_gate}
UNION ALL
SELECT *, 'no_truth' FROM ${spend_reconciliation} WHERE spend_truth <= 0 AND diff <> 0
