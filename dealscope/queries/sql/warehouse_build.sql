WITH sizes (model, layer, row_count) AS (
    SELECT 'stg_accounts', 'silver', count(*) FROM stg_accounts
    UNION ALL SELECT 'stg_contacts', 'silver', count(*) FROM stg_contacts
    UNION ALL SELECT 'stg_users', 'silver', count(*) FROM stg_users
    UNION ALL SELECT 'stg_opportunities', 'silver', count(*) FROM stg_opportunities
    UNION ALL SELECT 'stg_line_items', 'silver', count(*) FROM stg_line_items
    UNION ALL SELECT 'stg_stage_history', 'silver', count(*) FROM stg_stage_history
    UNION ALL SELECT 'stg_activities', 'silver', count(*) FROM stg_activities
    UNION ALL SELECT 'stg_contracts', 'silver', count(*) FROM stg_contracts
    UNION ALL SELECT 'stg_products', 'silver', count(*) FROM stg_products
    UNION ALL SELECT 'agent_performance', 'silver', count(*) FROM agent_performance
    UNION ALL SELECT 'client_deal_history', 'silver', count(*) FROM client_deal_history
    UNION ALL SELECT 'deal_activity_summary', 'silver', count(*) FROM deal_activity_summary
    UNION ALL SELECT 'deal_line_item_summary', 'silver', count(*) FROM deal_line_item_summary
    UNION ALL SELECT 'dim_account', 'gold', count(*) FROM dim_account
    UNION ALL SELECT 'dim_user', 'gold', count(*) FROM dim_user
    UNION ALL SELECT 'dim_product', 'gold', count(*) FROM dim_product
    UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
    UNION ALL SELECT 'fact_opportunities', 'gold', count(*) FROM fact_opportunities
    UNION ALL SELECT 'fact_line_items', 'gold', count(*) FROM fact_line_items
    UNION ALL SELECT 'fact_stage_history', 'gold', count(*) FROM fact_stage_history
    UNION ALL SELECT 'fact_opportunities_scored', 'gold', count(*) FROM fact_opportunities_scored
    UNION ALL SELECT 'deal_features', 'ml', count(*) FROM deal_features
),
results AS (SELECT * FROM silver_checks UNION ALL SELECT * FROM gold_checks UNION ALL SELECT * FROM feature_checks)
SELECT model, layer, if(layer = 'silver', 'view', 'table') AS kind, row_count,
       count(*) AS check_count, count(*) FILTER (violations > 0) AS failed_checks
FROM sizes JOIN results USING (model)
GROUP BY ALL
