WITH old AS ${billing_clean}, new AS (
    WITH billing_transactions AS (FROM billing_transactions UNION ALL FROM ${landing_billing_read})
    FROM ${billing_clean}
), altered AS (
    SELECT * EXCLUDE (data_source) FROM new EXCEPT SELECT * EXCLUDE (data_source) FROM old
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM old WHERE transaction_id IS NOT DISTINCT FROM new.transaction_id)
        THEN 'inserted'
    WHEN EXISTS (FROM altered WHERE transaction_id IS NOT DISTINCT FROM new.transaction_id)
        THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM new
