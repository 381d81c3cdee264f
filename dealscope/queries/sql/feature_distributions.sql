WITH wanted AS (
    SELECT outcome, target_is_won, unnest([
        'deal_value_log', 'discount_pct', 'total_days_in_funnel', 'days_in_negotiation_stage',
        'agent_trailing_12m_win_rate', 'client_win_rate', 'engagement_score', 'days_since_last_activity',
        'stage_regression_count', 'deal_velocity_score', 'line_item_count', 'contract_revision_count'
    ]) AS feature
    FROM (VALUES ('Won', 1), ('Lost', 0)) outcomes (outcome, target_is_won)
),
boxes AS (
    SELECT feature, outcome, count(value) AS value_count, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM wanted LEFT JOIN model_input_values USING (feature, target_is_won)
    GROUP BY ALL
)
SELECT own.*, abs(own.median - other.median) AS median_gap
FROM boxes own JOIN boxes other ON own.feature = other.feature AND own.outcome != other.outcome
