SELECT
    opportunity_id, stage, amount, total_days_in_funnel, win_probability, probability_band,
    top_positive_factors, top_negative_factors,
    median(amount) OVER () AS median_amount,
    ['Consider Dropping', 'Quick Wins', 'Rescue These', 'Close Now'][
        1 + 2 * (amount > median_amount)::INTEGER + (win_probability > 0.6)::INTEGER
    ] AS quadrant
FROM scored_open_deals
