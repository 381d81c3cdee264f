SELECT * EXCLUDE (age)
FROM ordered_predictions
QUALIFY age = min(age) OVER (PARTITION BY opportunity_id, prediction_date)
