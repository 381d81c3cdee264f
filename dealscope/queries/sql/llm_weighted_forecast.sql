SELECT
    division,
    count(*) AS open_deals,
    sum(amount) AS open_value,
    nullif(count(llm_win_probability), 0) AS llm_scored_deals,
    sum(amount * llm_win_probability) AS llm_weighted_value,
    sum(amount * win_probability) AS weighted_value
FROM scored_open_deals
GROUP BY division
