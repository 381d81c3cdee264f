WITH inputs AS (
    SELECT feature
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM deal_features) ON COLUMNS(*) INTO NAME feature VALUE filled)
    WHERE feature NOT IN (
        'opportunity_id', 'opportunity_sk', 'fiscal_year', 'fiscal_quarter', 'ml_split', 'target_is_won',
        'deal_value_raw', 'deal_complexity_score'
    )
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pairs,
           nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM model_input_values a
    JOIN model_input_values b ON a.opportunity_id = b.opportunity_id AND a.feature < b.feature
    WHERE a.target_is_won IS NOT NULL
    GROUP BY a.feature, b.feature
)
SELECT
    feature_a, feature_b, ifnull(pairs, 0) AS pair_count, correlation,
    ifnull(abs(correlation) > 0.75, false) AS is_redundant
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM inputs a JOIN inputs b ON a.feature < b.feature)
LEFT JOIN measured USING (feature_a, feature_b)
