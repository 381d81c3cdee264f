SELECT
    prediction_date,
    model_version,
    count(*) AS logged_rows,
    count(DISTINCT opportunity_id) AS deals,
    count(*) FILTER (probability_band = 'HIGH') AS high_rows,
    count(*) FILTER (probability_band = 'MEDIUM') AS medium_rows,
    count(*) FILTER (probability_band = 'LOW') AS low_rows,
    logged_rows - high_rows - medium_rows - low_rows AS other_rows,
    count(*) FILTER (win_predicted) AS predicted_won,
    count(*) FILTER (NOT win_predicted) AS predicted_lost,
    avg(win_probability) AS mean_probability
FROM ml_predictions
GROUP BY prediction_date, model_version
