SELECT
    opportunity_id,
    row_number() OVER (ORDER BY probability_delta DESC, opportunity_id) AS position,
    xgb_win_probability, llm_win_probability, probability_delta, higher_confidence_model, llm_reasoning,
    amount, account_name, full_name AS agent_name
FROM model_comparison
LEFT JOIN stg_opportunities USING (opportunity_id)
LEFT JOIN stg_accounts USING (account_id)
LEFT JOIN dim_user ON user_id = owner_user_id
WHERE disagreement_flag
