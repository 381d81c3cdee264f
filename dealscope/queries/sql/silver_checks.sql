WITH found (model, column_name, rule, violations) AS (
    SELECT 'stg_accounts', 'account_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_accounts GROUP BY account_id HAVING count(account_id) > 1)
    UNION ALL SELECT 'stg_accounts', 'account_id', 'not_null', count(*)
    FROM stg_accounts WHERE account_id IS NULL
    UNION ALL SELECT 'stg_contacts', 'contact_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_contacts GROUP BY contact_id HAVING count(contact_id) > 1)
    UNION ALL SELECT 'stg_contacts', 'contact_id', 'not_null', count(*)
    FROM stg_contacts WHERE contact_id IS NULL
    UNION ALL SELECT 'stg_users', 'user_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_users GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', count(*)
    FROM stg_users WHERE user_id IS NULL
    UNION ALL SELECT 'stg_opportunities', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_opportunities GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'stg_opportunities', 'opportunity_id', 'not_null', count(*)
    FROM stg_opportunities WHERE opportunity_id IS NULL
    UNION ALL SELECT 'stg_line_items', 'line_item_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_line_items GROUP BY line_item_id HAVING count(line_item_id) > 1)
    UNION ALL SELECT 'stg_line_items', 'line_item_id', 'not_null', count(*)
    FROM stg_line_items WHERE line_item_id IS NULL
    UNION ALL SELECT 'stg_stage_history', 'stage_history_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_stage_history GROUP BY stage_history_id HAVING count(stage_history_id) > 1)
    UNION ALL SELECT 'stg_stage_history', 'stage_history_id', 'not_null', count(*)
    FROM stg_stage_history WHERE stage_history_id IS NULL
    UNION ALL SELECT 'stg_activities', 'activity_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_activities GROUP BY activity_id HAVING count(activity_id) > 1)
    UNION ALL SELECT 'stg_activities', 'activity_id', 'not_null', count(*)
    FROM stg_activities WHERE activity_id IS NULL
    UNION ALL SELECT 'stg_contracts', 'contract_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_contracts GROUP BY contract_id HAVING count(contract_id) > 1)
    UNION ALL SELECT 'stg_contracts', 'contract_id', 'not_null', count(*)
    FROM stg_contracts WHERE contract_id IS NULL
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null', count(*)
    FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 'agent_performance', 'agent_id', 'unique', count(*)
    FROM (SELECT 1 FROM agent_performance GROUP BY agent_id HAVING count(agent_id) > 1)
    UNION ALL SELECT 'agent_performance', 'agent_id', 'not_null', count(*)
    FROM agent_performance WHERE agent_id IS NULL
    UNION ALL SELECT 'client_deal_history', 'account_id', 'unique', count(*)
    FROM (SELECT 1 FROM client_deal_history GROUP BY account_id HAVING count(account_id) > 1)
    UNION ALL SELECT 'client_deal_history', 'account_id', 'not_null', count(*)
    FROM client_deal_history WHERE account_id IS NULL
    UNION ALL SELECT 'deal_activity_summary', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM deal_activity_summary GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'deal_activity_summary', 'opportunity_id', 'not_null', count(*)
    FROM deal_activity_summary WHERE opportunity_id IS NULL
    UNION ALL SELECT 'deal_line_item_summary', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM deal_line_item_summary GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'deal_line_item_summary', 'opportunity_id', 'not_null', count(*)
    FROM deal_line_item_summary WHERE opportunity_id IS NULL
    UNION ALL SELECT 'stg_accounts', 'account_tier', 'accepted_values', count(*)
    FROM stg_accounts WHERE account_tier NOT IN (1, 2, 3)
    UNION ALL SELECT 'stg_users', 'seniority_level', 'accepted_values', count(*)
    FROM stg_users WHERE seniority_level NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'stg_opportunities', 'is_won', 'accepted_values', count(*)
    FROM stg_opportunities WHERE is_won NOT IN (0, 1)
)
SELECT *, violations = 0 AS passed FROM found
