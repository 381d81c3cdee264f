SELECT
    upper(trim(contact_id, ' ')) AS contact_id,
    upper(trim(account_id, ' ')) AS account_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    trim(job_title, ' ') AS job_title,
    upper(trim(department, ' ')) AS department,
    coalesce(is_primary_contact, 0) AS is_primary_contact,
    coalesce(is_decision_maker, 0) AS is_decision_maker,
    try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date,
    coalesce(is_active, 1) AS is_active
FROM (
    SELECT * FROM crm_contacts
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(contact_id, ' '))
        ORDER BY
            created_date DESC NULLS FIRST, contact_id NULLS FIRST, account_id NULLS FIRST,
            first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, job_title NULLS FIRST,
            department NULLS FIRST, is_primary_contact NULLS FIRST, is_decision_maker NULLS FIRST,
            is_active NULLS FIRST
    ) = 1
)
