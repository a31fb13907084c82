WITH withdrawn (load_date) AS (VALUES (DATE '2026-02-24'), (DATE '2026-02-25')),
    attribution_events AS (FROM attribution_events ANTI JOIN withdrawn USING (load_date)),
    billing_transactions AS (FROM billing_transactions ANTI JOIN withdrawn USING (load_date)),
    meta_spend_export AS (FROM meta_spend_export ANTI JOIN withdrawn USING (load_date))
FROM ${marketing_performance_daily}
