WITH found (model, column_name, rule, violations) AS (
    SELECT 'dim_account', 'account_sk', 'unique', count(*)
    FROM (SELECT 1 FROM dim_account GROUP BY account_sk HAVING count(account_sk) > 1)
    UNION ALL SELECT 'dim_account', 'account_sk', 'not_null', count(*)
    FROM dim_account WHERE account_sk IS NULL
    UNION ALL SELECT 'dim_account', 'account_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_account GROUP BY account_id HAVING count(account_id) > 1)
    UNION ALL SELECT 'dim_account', 'account_id', 'not_null', count(*)
    FROM dim_account WHERE account_id IS NULL
    UNION ALL SELECT 'dim_user', 'user_sk', 'unique', count(*)
    FROM (SELECT 1 FROM dim_user GROUP BY user_sk HAVING count(user_sk) > 1)
    UNION ALL SELECT 'dim_user', 'user_sk', 'not_null', count(*)
    FROM dim_user WHERE user_sk IS NULL
    UNION ALL SELECT 'dim_user', 'user_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_user GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL SELECT 'dim_user', 'user_id', 'not_null', count(*)
    FROM dim_user WHERE user_id IS NULL
    UNION ALL SELECT 'dim_product', 'product_sk', 'unique', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_sk HAVING count(product_sk) > 1)
    UNION ALL SELECT 'dim_product', 'product_sk', 'not_null', count(*)
    FROM dim_product WHERE product_sk IS NULL
    UNION ALL SELECT 'dim_product', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'dim_product', 'product_id', 'not_null', count(*)
    FROM dim_product WHERE product_id IS NULL
    UNION ALL SELECT 'dim_date', 'date_sk', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_sk HAVING count(date_sk) > 1)
    UNION ALL SELECT 'dim_date', 'date_sk', 'not_null', count(*)
    FROM dim_date WHERE date_sk IS NULL
    UNION ALL SELECT 'dim_date', 'date_day', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_day HAVING count(date_day) > 1)
    UNION ALL SELECT 'dim_date', 'date_day', 'not_null', count(*)
    FROM dim_date WHERE date_day IS NULL
    UNION ALL SELECT 'fact_opportunities', 'opportunity_sk', 'unique', count(*)
    FROM (SELECT 1 FROM fact_opportunities GROUP BY opportunity_sk HAVING count(opportunity_sk) > 1)
    UNION ALL SELECT 'fact_opportunities', 'opportunity_sk', 'not_null', count(*)
    FROM fact_opportunities WHERE opportunity_sk IS NULL
    UNION ALL SELECT 'fact_opportunities', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_opportunities GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'fact_opportunities', 'opportunity_id', 'not_null', count(*)
    FROM fact_opportunities WHERE opportunity_id IS NULL
    UNION ALL SELECT 'fact_opportunities_scored', 'opportunity_sk', 'unique', count(*)
    FROM (SELECT 1 FROM fact_opportunities_scored GROUP BY opportunity_sk HAVING count(opportunity_sk) > 1)
    UNION ALL SELECT 'fact_opportunities_scored', 'opportunity_sk', 'not_null', count(*)
    FROM fact_opportunities_scored WHERE opportunity_sk IS NULL
    UNION ALL SELECT 'fact_opportunities_scored', 'opportunity_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_opportunities_scored GROUP BY opportunity_id HAVING count(opportunity_id) > 1)
    UNION ALL SELECT 'fact_opportunities_scored', 'opportunity_id', 'not_null', count(*)
    FROM fact_opportunities_scored WHERE opportunity_id IS NULL
    UNION ALL SELECT 'fact_line_items', 'line_item_sk', 'unique', count(*)
    FROM (SELECT 1 FROM fact_line_items GROUP BY line_item_sk HAVING count(line_item_sk) > 1)
    UNION ALL SELECT 'fact_line_items', 'line_item_sk', 'not_null', count(*)
    FROM fact_line_items WHERE line_item_sk IS NULL
    UNION ALL SELECT 'fact_line_items', 'line_item_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_line_items GROUP BY line_item_id HAVING count(line_item_id) > 1)
    UNION ALL SELECT 'fact_line_items', 'line_item_id', 'not_null', count(*)
    FROM fact_line_items WHERE line_item_id IS NULL
    UNION ALL SELECT 'fact_stage_history', 'stage_history_sk', 'unique', count(*)
    FROM (SELECT 1 FROM fact_stage_history GROUP BY stage_history_sk HAVING count(stage_history_sk) > 1)
    UNION ALL SELECT 'fact_stage_history', 'stage_history_sk', 'not_null', count(*)
    FROM fact_stage_history WHERE stage_history_sk IS NULL
    UNION ALL SELECT 'fact_stage_history', 'stage_history_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_stage_history GROUP BY stage_history_id HAVING count(stage_history_id) > 1)
    UNION ALL SELECT 'fact_stage_history', 'stage_history_id', 'not_null', count(*)
    FROM fact_stage_history WHERE stage_history_id IS NULL
    UNION ALL SELECT 'fact_opportunities', 'account_sk', 'not_null', count(*)
    FROM fact_opportunities WHERE account_sk IS NULL
    UNION ALL SELECT 'fact_opportunities', 'account_sk', 'relationships', count(*)
    FROM fact_opportunities WHERE account_sk IS NOT NULL
        AND account_sk NOT IN (SELECT account_sk FROM dim_account)
    UNION ALL SELECT 'fact_opportunities', 'user_sk', 'not_null', count(*)
    FROM fact_opportunities WHERE user_sk IS NULL
    UNION ALL SELECT 'fact_opportunities', 'user_sk', 'relationships', count(*)
    FROM fact_opportunities WHERE user_sk IS NOT NULL
        AND user_sk NOT IN (SELECT user_sk FROM dim_user)
    UNION ALL SELECT 'fact_opportunities', 'created_date_sk', 'not_null', count(*)
    FROM fact_opportunities WHERE created_date_sk IS NULL
    UNION ALL SELECT 'fact_opportunities', 'created_date_sk', 'relationships', count(*)
    FROM fact_opportunities WHERE created_date_sk IS NOT NULL
        AND created_date_sk NOT IN (SELECT date_sk FROM dim_date)
    UNION ALL SELECT 'fact_line_items', 'opportunity_sk', 'not_null', count(*)
    FROM fact_line_items WHERE opportunity_sk IS NULL
    UNION ALL SELECT 'fact_line_items', 'opportunity_sk', 'relationships', count(*)
    FROM fact_line_items WHERE opportunity_sk IS NOT NULL
        AND opportunity_sk NOT IN (SELECT opportunity_sk FROM fact_opportunities)
    UNION ALL SELECT 'fact_line_items', 'product_sk', 'not_null', count(*)
    FROM fact_line_items WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_line_items', 'product_sk', 'relationships', count(*)
    FROM fact_line_items WHERE product_sk IS NOT NULL
        AND product_sk NOT IN (SELECT product_sk FROM dim_product)
    UNION ALL SELECT 'fact_stage_history', 'opportunity_sk', 'not_null', count(*)
    FROM fact_stage_history WHERE opportunity_sk IS NULL
    UNION ALL SELECT 'fact_stage_history', 'opportunity_sk', 'relationships', count(*)
    FROM fact_stage_history WHERE opportunity_sk IS NOT NULL
        AND opportunity_sk NOT IN (SELECT opportunity_sk FROM fact_opportunities)
    UNION ALL SELECT 'fact_opportunities', 'amount', 'not_null', count(*)
    FROM fact_opportunities WHERE amount IS NULL
    UNION ALL SELECT 'dim_product', 'is_active', 'accepted_values', count(*)
    FROM dim_product WHERE is_active NOT IN (0, 1)
    UNION ALL SELECT 'fact_opportunities', 'is_won', 'accepted_values', count(*)
    FROM fact_opportunities WHERE is_won NOT IN (0, 1)
    UNION ALL SELECT 'dim_account', 'account_tier', 'accepted_values', count(*)
    FROM dim_account WHERE account_tier NOT IN (1, 2, 3)
    UNION ALL SELECT 'fact_opportunities_scored', 'probability_band', 'accepted_values', count(*)
    FROM fact_opportunities_scored WHERE probability_band NOT IN ('HIGH', 'MEDIUM', 'LOW')
)
SELECT *, violations = 0 AS passed FROM found
