SELECT created_at_local::DATE AS transaction_date, campaign_id,
    sum(charged)::DECIMAL(24, 9) AS gross_revenue,
    sum(refunded)::DECIMAL(24, 9) AS refund_amount,
    sum(amount_usd)::DECIMAL(24, 9) AS net_revenue
FROM ${credited_transactions}
GROUP BY ALL
