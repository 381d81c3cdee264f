SELECT
    product_id, fiscal_year, product_name, product_category,
    count(*) AS line_count,
    nullif(count(DISTINCT opportunity_id), 0) AS deals,
    sum(net_amount) FILTER (is_won = 1) AS won_net_amount,
    sum(net_amount) FILTER (is_open = 1) AS open_net_amount,
    avg(discount_applied_pct) AS avg_discount_pct
FROM fact_line_items LEFT JOIN dim_product USING (product_id)
GROUP BY product_id, fiscal_year, product_name, product_category
