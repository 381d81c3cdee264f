SELECT xgb_win_probability, llm_win_probability, disagreement_flag,
       count(*) AS deals, min(opportunity_id) AS first_opportunity_id
FROM model_comparison
GROUP BY ALL
