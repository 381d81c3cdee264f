SELECT d.*, p.* EXCLUDE (opportunity_id), llm_win_probability, llm_probability_band, llm_reasoning
FROM stg_opportunities d
LEFT JOIN latest_predictions p ON p.opportunity_id = d.opportunity_id
LEFT JOIN llm_parse_replies r ON r.opportunity_id = d.opportunity_id AND is_latest
WHERE is_open = 1
