SELECT
    amount, win_probability, probability_band,
    count(*) AS deals,
    sum(total_days_in_funnel)::BIGINT AS total_days_in_funnel,
    min(COLUMNS('^(opportunity_id|stage|top_positive_factors|top_negative_factors)$')) AS 'first_\1'
FROM scored_open_deals
GROUP BY ALL
