SELECT
    upper(trim(user_id, ' ')) AS user_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    trim(role, ' ') AS role,
    upper(trim(division, ' ')) AS division,
    upper(trim(region, ' ')) AS region,
    coalesce(seniority_level, 2) AS seniority_level,
    try_cast(regexp_extract(hire_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS hire_date,
    coalesce(is_active, 1) AS is_active,
    upper(trim(manager_id, ' ')) AS manager_id,
    coalesce(target_deals_per_year, 20) AS target_deals_per_year
FROM (
    SELECT * FROM crm_users
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(user_id, ' '))
        ORDER BY
            hire_date DESC NULLS FIRST, user_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
            email NULLS FIRST, role NULLS FIRST, division NULLS FIRST, region NULLS FIRST,
            seniority_level NULLS FIRST, is_active NULLS FIRST, manager_id NULLS FIRST,
            target_deals_per_year NULLS FIRST
    ) = 1
)
