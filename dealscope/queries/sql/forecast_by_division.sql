SELECT
    grouping(u.division) = 1 AS is_total,
    u.division AS agent_division,
    sum(1) FILTER (is_open = 1)::BIGINT AS open_deals,
    sum(amount) FILTER (is_open = 1) AS open_value,
    sum(amount * win_probability) FILTER (is_open = 1) AS weighted_value,
    sum(1) FILTER (is_open = 1 AND probability_band = 'HIGH')::BIGINT AS high_confidence_deals,
    sum(amount) FILTER (is_open = 1 AND probability_band = 'LOW') AS at_risk_value,
    avg(win_probability) FILTER (is_open = 1) AS avg_win_probability,
    sum(amount) FILTER (is_won = 1) AS closed_revenue,
    weighted_value / nullif(closed_revenue, 0) AS coverage,
    ['red', 'amber', 'green'][1 + (coverage >= 2)::INTEGER + (coverage > 4)::INTEGER] AS coverage_colour
FROM stg_opportunities
LEFT JOIN latest_predictions USING (opportunity_id)
LEFT JOIN stg_users u ON user_id = owner_user_id
GROUP BY ROLLUP (u.division)
