SELECT
    f.*, win_probability, win_predicted, probability_band, top_positive_factors, top_negative_factors,
    model_version, prediction_date, scored_at AS last_scored_at
FROM fact_opportunities f LEFT JOIN latest_predictions USING (opportunity_id)
