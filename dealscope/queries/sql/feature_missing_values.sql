WITH nulls (column_name) AS (
    SELECT feature FROM model_input_values WHERE value IS NULL
    UNION ALL SELECT 'target_is_won' FROM deal_features WHERE target_is_won IS NULL
    UNION ALL SELECT 'opportunity_id' FROM deal_features WHERE opportunity_id IS NULL
    UNION ALL SELECT 'ml_split' FROM deal_features WHERE ml_split IS NULL
    UNION ALL SELECT 'fiscal_year' FROM deal_features WHERE fiscal_year IS NULL
)
SELECT
    column_name,
    count(*) AS null_count,
    round(10000 * count(*) / (SELECT count(*) FROM deal_features)) / 100 AS null_pct,
    row_number() OVER (ORDER BY count(*) DESC, column_name)::INTEGER AS position
FROM nulls
GROUP BY column_name
