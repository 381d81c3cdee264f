SELECT *, row_number() OVER (
    ORDER BY scored_at DESC NULLS FIRST, prediction_date DESC, model_version DESC, win_probability DESC,
        win_predicted DESC NULLS LAST, probability_band DESC NULLS LAST,
        top_positive_factors DESC NULLS LAST, top_negative_factors DESC NULLS LAST
) AS age
FROM ml_predictions
