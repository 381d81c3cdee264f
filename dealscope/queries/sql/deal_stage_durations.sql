SELECT
    opportunity_id,
    coalesce(sum(days_in_stage) FILTER (stage_order = 1), 0)::BIGINT AS days_in_lead_stage,
    coalesce(sum(days_in_stage) FILTER (stage_order = 2), 0)::BIGINT AS days_in_qualified_stage,
    coalesce(sum(days_in_stage) FILTER (stage_order = 3), 0)::BIGINT AS days_in_opportunity_stage,
    coalesce(sum(days_in_stage) FILTER (stage_order = 4), 0)::BIGINT AS days_in_negotiation_stage,
    sum(is_regression)::BIGINT AS stage_regression_count
FROM stg_stage_history
GROUP BY opportunity_id
