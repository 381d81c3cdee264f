SELECT
    a.account_id,
    a.last_activity_date AS stored_activity_date,
    max(t.activity_date) AS last_activity_date,
    a.last_activity_date IS DISTINCT FROM max(t.activity_date) AS is_changed
FROM stg_accounts a
LEFT JOIN stg_opportunities o USING (account_id)
LEFT JOIN stg_activities t USING (opportunity_id)
GROUP BY a.account_id, a.last_activity_date
