WITH children AS (
    SELECT deal.opportunity_id AS matched, 'stage' AS kind, NULL::DOUBLE AS figure
    FROM fact_stage_history LEFT JOIN fact_opportunities_scored deal USING (opportunity_sk)
    UNION ALL
    SELECT deal.opportunity_id, 'verdict', llm_win_probability
    FROM llm_parse_replies LEFT JOIN fact_opportunities_scored deal USING (opportunity_id)
    UNION ALL
    SELECT deal.opportunity_id, 'comparison', probability_delta
    FROM model_comparison LEFT JOIN fact_opportunities_scored deal USING (opportunity_id)
),
parents AS (
    SELECT opportunity_id, amount, win_probability, account_name, full_name AS agent_name, year AS created_year
    FROM fact_opportunities_scored
    LEFT JOIN dim_account USING (account_sk)
    LEFT JOIN dim_user USING (user_sk)
    LEFT JOIN dim_date ON date_sk = created_date_sk
    UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL
)
SELECT
    parents.*,
    count(*) FILTER (kind = 'stage') AS stage_rows,
    count(*) FILTER (kind = 'verdict') AS llm_rows,
    count(*) FILTER (kind = 'comparison') AS comparison_rows,
    avg(figure) FILTER (kind = 'verdict') AS avg_llm_probability,
    max(figure) FILTER (kind = 'comparison') AS max_delta
FROM parents
LEFT JOIN children ON matched IS NOT DISTINCT FROM opportunity_id
GROUP BY ALL
