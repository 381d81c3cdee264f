WITH found (model, column_name, rule, violations) AS (
    SELECT 'deal_features', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM deal_features GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'deal_features', 'opportunity_id', 'not_null', count(*)
    FROM deal_features WHERE opportunity_id IS NULL
    UNION ALL SELECT 'deal_features', 'opportunity_sk', 'not_null', count(*)
    FROM deal_features WHERE opportunity_sk IS NULL
    UNION ALL SELECT 'deal_features', 'ml_split', 'accepted_values', count(*)
    FROM deal_features WHERE ml_split NOT IN ('train', 'test', 'score')
    UNION ALL SELECT 'deal_features', 'target_is_won', 'accepted_values', count(*)
    FROM deal_features WHERE target_is_won NOT IN (0, 1)
    UNION ALL SELECT 'deal_features', 'discount_risk_score', 'accepted_values', count(*)
    FROM deal_features WHERE discount_risk_score NOT IN (0, 1, 2, 3, 4)
    UNION ALL SELECT 'deal_features', 'deal_type_encoded', 'accepted_values', count(*)
    FROM deal_features WHERE deal_type_encoded NOT IN (-1, 0, 1, 2, 3)
    UNION ALL SELECT 'deal_features', 'division_encoded', 'accepted_values', count(*)
    FROM deal_features WHERE division_encoded NOT IN (-1, 0, 1, 2, 3)
    UNION ALL SELECT 'deal_features', 'region_encoded', 'accepted_values', count(*)
    FROM deal_features WHERE region_encoded NOT IN (-1, 0, 1, 2, 3, 4)
    UNION ALL SELECT 'deal_features', 'account_tier', 'accepted_values', count(*)
    FROM deal_features WHERE account_tier NOT IN (1, 2, 3)
    UNION ALL SELECT 'deal_features', 'discount_pct', 'accepted_range', count(*)
    FROM deal_features WHERE discount_pct NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'deal_features', 'agent_trailing_12m_win_rate', 'accepted_range', count(*)
    FROM deal_features WHERE agent_trailing_12m_win_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'deal_features', 'agent_win_rate_this_division', 'accepted_range', count(*)
    FROM deal_features WHERE agent_win_rate_this_division NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'deal_features', 'client_win_rate', 'accepted_range', count(*)
    FROM deal_features WHERE client_win_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'deal_features', 'engagement_score', 'accepted_range', count(*)
    FROM deal_features WHERE engagement_score NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'deal_features', 'positive_activity_ratio', 'accepted_range', count(*)
    FROM deal_features WHERE positive_activity_ratio NOT BETWEEN 0 AND 1
)
SELECT *, violations = 0 AS passed FROM found
