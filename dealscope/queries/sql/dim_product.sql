SELECT
    md5(product_id) AS product_sk, product_id, product_name, product_category, division, unit_type,
    standard_unit_price, price_range_low, price_range_high, is_active, catalogue_added_date
FROM stg_products
