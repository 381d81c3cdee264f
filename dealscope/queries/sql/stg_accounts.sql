SELECT
    upper(trim(account_id, ' ')) AS account_id,
    trim(account_name, ' ') AS account_name,
    upper(trim(industry, ' ')) AS industry,
    upper(trim(country, ' ')) AS country,
    upper(trim(region, ' ')) AS region,
    upper(trim(annual_revenue_band, ' ')) AS annual_revenue_band,
    upper(trim(account_type, ' ')) AS account_type,
    coalesce(account_tier, 3) AS account_tier,
    coalesce(number_of_employees, 0) AS number_of_employees,
    coalesce(is_active, 1) AS is_active,
    try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date,
    try_cast(regexp_extract(last_activity_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS last_activity_date
FROM (
    SELECT * FROM crm_accounts
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(account_id, ' '))
        ORDER BY
            created_date DESC NULLS FIRST, account_id NULLS FIRST, account_name NULLS FIRST,
            industry NULLS FIRST, country NULLS FIRST, region NULLS FIRST, annual_revenue_band NULLS FIRST,
            account_type NULLS FIRST, account_tier NULLS FIRST, number_of_employees NULLS FIRST,
            is_active NULLS FIRST, last_activity_date NULLS FIRST
    ) = 1
)
