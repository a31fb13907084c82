SELECT 'meta' AS ad_feed, * EXCLUDE (exported_at) FROM ${meta_spend_clean}
UNION ALL SELECT 'google', * FROM ${google_spend_clean}
UNION ALL SELECT 'tiktok', * FROM ${tiktok_spend_usd}
