WITH broken (model, row_id, link, link_value) AS (
    SELECT 'fact_opportunities', opportunity_id, 'account', account_id
    FROM stg_opportunities ANTI JOIN stg_accounts USING (account_id)
    UNION ALL SELECT 'fact_opportunities', opportunity_id, 'user', owner_user_id
    FROM stg_opportunities ANTI JOIN stg_users ON user_id = owner_user_id
    UNION ALL SELECT 'fact_opportunities', opportunity_id, 'date', created_date::VARCHAR
    FROM stg_opportunities WHERE created_date IS NULL OR year(created_date) NOT BETWEEN 2015 AND 2025
    UNION ALL SELECT 'fact_line_items', line_item_id, 'opportunity', opportunity_id
    FROM stg_line_items ANTI JOIN stg_opportunities USING (opportunity_id)
    UNION ALL SELECT 'fact_line_items', line_item_id, 'product', product_id
    FROM stg_line_items ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'fact_stage_history', stage_history_id, 'opportunity', opportunity_id
    FROM stg_stage_history ANTI JOIN stg_opportunities USING (opportunity_id)
)
SELECT *, if(link_value IS NULL, 'missing', 'unknown') AS reason FROM broken
