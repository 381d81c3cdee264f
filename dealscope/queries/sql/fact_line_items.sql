SELECT
    md5(line_item_id) AS line_item_sk, opportunity_sk, account_sk, user_sk, created_date_sk AS opportunity_date_sk,
    ifnull(md5(product_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS product_sk,
    line_item_id, opportunity_id, product_id, line_item_name, line_item_type, unit_type, 'USD' AS currency_code,
    unit_price, quantity, gross_amount, discount_applied_pct, net_amount, is_negotiated, l.created_date,
    division, region, is_won, is_open, fiscal_year, fiscal_quarter
FROM stg_line_items l LEFT JOIN keyed_deals USING (opportunity_id)
