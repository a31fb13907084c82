WITH meta_spend_export AS (FROM meta_spend_export UNION ALL FROM ${landed_meta_spend})
FROM ${meta_spend_clean}
