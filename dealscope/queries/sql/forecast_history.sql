SELECT
    prediction_date,
    count(*) AS scored_deals,
    sum(amount) AS scored_value,
    sum(amount * win_probability) AS weighted_value,
    sum(amount) FILTER (is_won = 1) AS won_value,
    sum(amount) FILTER (is_won = 0) AS lost_value,
    sum(amount) FILTER (is_won IS NULL) AS undecided_value
FROM daily_predictions JOIN stg_opportunities USING (opportunity_id)
GROUP BY prediction_date
