WITH attribution_events AS (FROM attribution_events WHERE load_date <= '2026-02-20'),
    billing_transactions AS (FROM billing_transactions WHERE load_date <= '2026-02-20'),
    meta_spend_export AS (FROM meta_spend_export WHERE load_date <= '2026-02-20'),
    tiktok_spend_hourly AS (FROM tiktok_spend_hourly WHERE load_date <= '2026-02-20'),
    forex_rates AS (FROM forex_rates WHERE load_date <= '2026-02-20')
FROM ${marketing_performance_daily}
