SELECT
    upper(trim(line_item_id, ' ')) AS line_item_id,
    upper(trim(opportunity_id, ' ')) AS opportunity_id,
    upper(trim(product_id, ' ')) AS product_id,
    trim(line_item_name, ' ') AS line_item_name,
    trim(line_item_type, ' ') AS line_item_type,
    lower(trim(unit_type, ' ')) AS unit_type,
    unit_price,
    quantity,
    gross_amount,
    discount_applied_pct,
    net_amount,
    coalesce(is_negotiated, 0) AS is_negotiated,
    try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date
FROM (
    SELECT * FROM crm_line_items
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(line_item_id, ' '))
        ORDER BY
            created_date DESC NULLS FIRST, line_item_id NULLS FIRST, opportunity_id NULLS FIRST,
            product_id NULLS FIRST, line_item_name NULLS FIRST, line_item_type NULLS FIRST,
            unit_type NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST, gross_amount NULLS FIRST,
            discount_applied_pct NULLS FIRST, net_amount NULLS FIRST, is_negotiated NULLS FIRST
    ) = 1
)
