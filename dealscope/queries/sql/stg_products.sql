SELECT
    upper(trim(product_id, ' ')) AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(product_category, ' ') AS product_category,
    CASE upper(trim(division, ' '))
        WHEN 'TALENTEDGE' THEN 'TalentEdge'
        WHEN 'CREATIVEMOTION' THEN 'CreativeMotion'
        WHEN 'PULSEMEDIA' THEN 'PulseMedia'
        WHEN 'BRANDVAULT' THEN 'BrandVault'
        ELSE trim(division, ' ')
    END AS division,
    standard_unit_price,
    lower(trim(unit_type, ' ')) AS unit_type,
    price_range_low,
    price_range_high,
    coalesce(is_active, 1) AS is_active,
    try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS catalogue_added_date
FROM (
    SELECT * FROM crm_products
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(product_id, ' '))
        ORDER BY
            created_date DESC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
            product_category NULLS FIRST, division NULLS FIRST, standard_unit_price NULLS FIRST,
            unit_type NULLS FIRST, price_range_low NULLS FIRST, price_range_high NULLS FIRST,
            is_active NULLS FIRST
    ) = 1
)
