SELECT
    division, probability_band,
    sum(1) FILTER (is_open = 1)::BIGINT AS open_deals,
    sum(amount) FILTER (is_open = 1) AS open_value,
    sum(amount * win_probability) FILTER (is_open = 1) AS weighted_value,
    sum(sum(1) FILTER (is_open = 1 AND probability_band = 'HIGH'))
        OVER bands::BIGINT AS high_confidence_deals,
    sum(sum(amount) FILTER (is_open = 1 AND probability_band = 'LOW'))
        OVER bands AS at_risk_value,
    avg(win_probability) FILTER (is_open = 1) AS avg_win_probability,
    sum(sum(amount) FILTER (is_open = 1 AND probability_band = 'HIGH'))
        OVER bands AS high_value,
    sum(sum(amount) FILTER (is_open = 1 AND probability_band = 'MEDIUM'))
        OVER bands AS medium_value,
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
GROUP BY division, probability_band
WINDOW bands AS (PARTITION BY division)
