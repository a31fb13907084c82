-- Every transaction of a user with an install, with its age and what it adds to each measure.
SELECT b.*, first_touch_campaign_id AS campaign_id, first_install_at_local::DATE AS install_date,
    created_at_local::DATE - first_install_at_local::DATE AS age,
    CASE type WHEN 'charge' THEN amount_usd ELSE 0 END AS charged,
    CASE type WHEN 'refund' THEN -amount_usd ELSE 0 END AS refunded
FROM ${billing_clean} AS b JOIN ${first_touch} USING (user_id)
