SELECT
    nullif(count(DISTINCT [account_id]) FILTER (is_open = 1 AND days_since_last_activity >= 90), 0) AS at_risk_clients,
    sum(amount) FILTER (is_won = 1) AS lifetime_value,
    nullif(avg(is_won) FILTER (is_won IN (0, 1)), 0) AS win_rate
FROM stg_opportunities LEFT JOIN deal_activity_summary USING (opportunity_id)
