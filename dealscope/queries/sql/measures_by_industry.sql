SELECT
    industry AS account_industry, seniority_level AS owner_seniority_level, year AS created_year,
    sum(1) FILTER (is_open = 1)::BIGINT AS open_deals,
    sum(amount) FILTER (is_open = 1) AS open_value,
    sum(amount * win_probability) FILTER (is_open = 1) AS weighted_value,
    sum(1) FILTER (is_open = 1 AND probability_band = 'HIGH')::BIGINT AS high_confidence_deals,
    sum(amount) FILTER (is_open = 1 AND probability_band = 'LOW') AS at_risk_value,
    avg(win_probability) FILTER (is_open = 1) AS avg_win_probability,
    sum(amount) FILTER (is_open = 1 AND probability_band = 'HIGH') AS high_value,
    sum(amount) FILTER (is_open = 1 AND probability_band = 'MEDIUM') AS medium_value,
    at_risk_value AS low_value,
    sum(1) FILTER (is_won = 1)::BIGINT AS won_deals,
    sum(1) FILTER (is_won IN (0, 1))::BIGINT AS decided_deals,
    won_deals / decided_deals AS win_rate,
    avg(total_days_in_funnel) FILTER (is_won = 1) AS avg_days_to_close,
    sum(amount) FILTER (is_won = 1) AS closed_revenue,
    closed_revenue AS lifetime_value,
    weighted_value / nullif(closed_revenue, 0) AS coverage,
    nullif(count(DISTINCT account_sk) FILTER (is_open = 1 AND days_since_last_activity >= 90), 0) AS at_risk_clients,
    30 AS overload_line
FROM fact_opportunities_scored
LEFT JOIN dim_account USING (account_sk)
LEFT JOIN dim_user USING (user_sk)
LEFT JOIN dim_date ON date_sk = created_date_sk
GROUP BY industry, seniority_level, year
