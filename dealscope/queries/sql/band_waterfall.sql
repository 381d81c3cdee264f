SELECT
    steps.position, step, nullif(count(opportunity_id), 0) AS deals, sum(amount) AS step_value,
    sum(coalesce(sum(amount), 0)) OVER (ORDER BY steps.position) AS running_value
FROM (VALUES (1, 'HIGH'), (2, 'MEDIUM'), (3, 'LOW'), (4, 'OTHER')) steps ("position", step)
LEFT JOIN scored_open_deals ON step = if(probability_band IN ('HIGH', 'MEDIUM', 'LOW'), probability_band, 'OTHER')
GROUP BY steps.position, step
UNION ALL
SELECT 5, 'WEIGHTED', nullif(count(win_probability), 0), sum(amount * win_probability), NULL
FROM scored_open_deals
