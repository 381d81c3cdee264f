SELECT
    opportunity_id,
    count(*) AS line_item_count,
    count(DISTINCT line_item_type) AS distinct_line_item_types,
    line_item_count * distinct_line_item_types AS deal_complexity_score,
    sum(gross_amount) AS total_gross_amount,
    sum(net_amount) AS total_net_amount,
    max(discount_applied_pct) AS max_line_item_discount,
    avg(discount_applied_pct) AS avg_line_item_discount,
    if(bool_or(regexp_matches(line_item_type, '(?i)usage rights')), 1, 0) AS has_usage_rights,
    if(bool_or(regexp_matches(line_item_type, '(?i)minimum guarantee|mg')), 1, 0) AS has_minimum_guarantee,
    sum(is_negotiated)::BIGINT AS negotiated_item_count
FROM stg_line_items
GROUP BY opportunity_id
