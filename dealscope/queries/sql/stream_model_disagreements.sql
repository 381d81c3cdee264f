SELECT
    opportunity_id, prediction_date, win_probability AS xgb_win_probability, llm_win_probability,
    round(abs(win_probability - llm_win_probability), 6) AS probability_delta,
    probability_delta > 0.25 AS disagreement_flag
FROM daily_predictions JOIN llm_parse_replies USING (opportunity_id, prediction_date)
QUALIFY row_number() OVER (PARTITION BY opportunity_id, prediction_date ORDER BY requested_at DESC, request_id DESC) = 1
