SELECT
    account_id, account_name, industry, account_tier, count(*) AS silent_deals,
    max(days_since_last_activity) AS max_days_silent, max_days_silent > 90 AS is_at_risk
FROM stg_opportunities
JOIN deal_activity_summary USING (opportunity_id)
LEFT JOIN stg_accounts USING (account_id)
WHERE is_open = 1 AND days_since_last_activity > 60
GROUP BY account_id, account_name, industry, account_tier
