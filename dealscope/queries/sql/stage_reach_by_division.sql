SELECT
    division, fiscal_year,
    sum(1) FILTER (stage_order = 1)::BIGINT AS reached_lead,
    sum(1) FILTER (stage_order = 2)::BIGINT AS reached_qualified,
    sum(1) FILTER (stage_order = 3)::BIGINT AS reached_opportunity,
    sum(1) FILTER (stage_order = 4)::BIGINT AS reached_negotiation
FROM fact_stage_history
GROUP BY division, fiscal_year
