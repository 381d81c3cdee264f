WITH sliced AS (
    SELECT
        if(range = 0, 'total', array_to_string(
            list_where(['agent_id', 'division', 'region', 'fiscal_year'], [range & b > 0 FOR b IN [1, 2, 4, 8]]), ','
        )) AS sliced_by,
        if(range & 1 > 0, owner_user_id, NULL) AS agent_id,
        if(range & 2 > 0, division, NULL) AS division,
        if(range & 4 > 0, region, NULL) AS region,
        if(range & 8 > 0 AND year(created_date) BETWEEN 2015 AND 2025, year(created_date), NULL)::INTEGER
            AS fiscal_year,
        amount, win_probability, probability_band
    FROM scored_open_deals, range(16)
)
SELECT
    sliced_by, agent_id, division, region, fiscal_year,
    count(*) AS open_deals,
    sum(amount) AS open_value,
    sum(amount * win_probability) AS weighted_value,
    sum(1) FILTER (probability_band = 'HIGH')::BIGINT AS high_confidence_deals,
    sum(amount) FILTER (probability_band = 'LOW') AS at_risk_value,
    avg(win_probability) AS avg_win_probability
FROM sliced
GROUP BY ALL
