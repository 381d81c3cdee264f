SELECT
    opportunity_id, full_name AS agent_name, account_name, d.division, lead_source, stage, amount,
    total_days_in_funnel, ifnull(days_in_negotiation_stage, 0) AS days_in_negotiation_stage,
    days_since_last_activity, win_probability, probability_band,
    ['red', 'amber', 'green'][1 + (win_probability >= 0.35)::INTEGER + (win_probability > 0.6)::INTEGER]
        AS gauge_colour,
    top_positive_factors, top_negative_factors, prediction_date,
    llm_win_probability, llm_probability_band, llm_reasoning
FROM scored_open_deals d
LEFT JOIN deal_stage_durations USING (opportunity_id)
LEFT JOIN deal_activity_summary USING (opportunity_id)
LEFT JOIN stg_accounts USING (account_id)
LEFT JOIN dim_user ON user_id = owner_user_id
