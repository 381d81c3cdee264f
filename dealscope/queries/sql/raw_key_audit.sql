WITH raw (table_name, raw_id, content) AS (
    SELECT 'crm_accounts', account_id, CAST(row(*COLUMNS(* EXCLUDE (account_id))) AS VARCHAR)
    FROM crm_accounts
    UNION ALL
    SELECT 'crm_contacts', contact_id, CAST(row(*COLUMNS(* EXCLUDE (contact_id))) AS VARCHAR)
    FROM crm_contacts
    UNION ALL
    SELECT 'crm_users', user_id, CAST(row(*COLUMNS(* EXCLUDE (user_id))) AS VARCHAR)
    FROM crm_users
    UNION ALL
    SELECT 'crm_opportunities', opportunity_id, CAST(row(*COLUMNS(* EXCLUDE (opportunity_id))) AS VARCHAR)
    FROM crm_opportunities
    UNION ALL
    SELECT 'crm_line_items', line_item_id, CAST(row(*COLUMNS(* EXCLUDE (line_item_id))) AS VARCHAR)
    FROM crm_line_items
    UNION ALL
    SELECT 'crm_stage_history', stage_history_id, CAST(row(*COLUMNS(* EXCLUDE (stage_history_id))) AS VARCHAR)
    FROM crm_stage_history
    UNION ALL
    SELECT 'crm_activities', activity_id, CAST(row(*COLUMNS(* EXCLUDE (activity_id))) AS VARCHAR)
    FROM crm_activities
    UNION ALL
    SELECT 'crm_contracts', contract_id, CAST(row(*COLUMNS(* EXCLUDE (contract_id))) AS VARCHAR)
    FROM crm_contracts
    UNION ALL
    SELECT 'crm_products', product_id, CAST(row(*COLUMNS(* EXCLUDE (product_id))) AS VARCHAR)
    FROM crm_products
),
records AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT (raw_id, content)) AS versions,
           count(DISTINCT raw_id) AS spellings, count(DISTINCT content) AS contents
    FROM raw
    GROUP BY table_name, upper(trim(raw_id, ' '))
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS raw_rows, ifnull(sum(versions), 0)::BIGINT AS distinct_rows,
       ifnull(sum(spellings), 0)::BIGINT AS raw_ids, count(copies) AS cleaned_ids,
       count(*) FILTER (spellings > 1) AS respelled_ids, count(*) FILTER (contents > 1) AS conflicting_ids
FROM unnest([
    'crm_accounts', 'crm_contacts', 'crm_users', 'crm_opportunities', 'crm_line_items',
    'crm_stage_history', 'crm_activities', 'crm_contracts', 'crm_products'
]) exports (table_name)
LEFT JOIN records USING (table_name)
GROUP BY table_name
