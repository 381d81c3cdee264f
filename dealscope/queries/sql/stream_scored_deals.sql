SELECT
    opportunity_id, amount, is_open, win_probability, win_predicted, probability_band,
    top_positive_factors, top_negative_factors, model_version, prediction_date,
    scored_at AS last_scored_at, amount * win_probability AS weighted_value
FROM stg_opportunities LEFT JOIN latest_predictions USING (opportunity_id)
