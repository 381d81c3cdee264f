WITH sole AS (SELECT * FROM scored_open_deals QUALIFY count(*) OVER (PARTITION BY opportunity_name) = 1)
SELECT
    choices.opportunity_name,
    win_probability AS selected_win_probability,
    amount AS selected_amount,
    stage AS selected_stage,
    total_days_in_funnel AS selected_days_in_funnel,
    if(opportunity_id IS NULL, 'Select a deal above', top_positive_factors) AS selected_positive_factors,
    if(opportunity_id IS NULL, 'Select a deal above', top_negative_factors) AS selected_risk_factors,
    llm_win_probability AS selected_llm_probability,
    llm_probability_band AS selected_llm_band,
    if(opportunity_id IS NULL, 'Select a deal above', llm_reasoning) AS selected_llm_reasoning
FROM (SELECT DISTINCT opportunity_name FROM scored_open_deals) choices
LEFT JOIN sole ON sole.opportunity_name IS NOT DISTINCT FROM choices.opportunity_name
