FROM ${reconciliation_gate}
WHERE spend_date IS NOT NULL AND platform IS NOT NULL
