SELECT
    upper(trim(contract_id, ' ')) AS contract_id,
    upper(trim(opportunity_id, ' ')) AS opportunity_id,
    upper(trim(account_id, ' ')) AS account_id,
    try_cast(regexp_extract(contract_start_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS contract_start_date,
    try_cast(regexp_extract(contract_end_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS contract_end_date,
    coalesce(contract_duration_months, 12) AS contract_duration_months,
    contract_value,
    trim(payment_terms, ' ') AS payment_terms,
    try_cast(regexp_extract(signed_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS signed_date,
    upper(trim(contract_status, ' ')) AS contract_status,
    coalesce(has_royalty_clause, 0) AS has_royalty_clause,
    royalty_pct,
    royalty_threshold_usd,
    coalesce(number_of_revisions, 0) AS number_of_revisions
FROM (
    SELECT * FROM crm_contracts
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(contract_id, ' '))
        ORDER BY
            signed_date DESC NULLS FIRST, contract_id NULLS FIRST, opportunity_id NULLS FIRST,
            account_id NULLS FIRST, contract_start_date NULLS FIRST, contract_end_date NULLS FIRST,
            contract_duration_months NULLS FIRST, contract_value NULLS FIRST, payment_terms NULLS FIRST,
            contract_status NULLS FIRST, has_royalty_clause NULLS FIRST, royalty_pct NULLS FIRST,
            royalty_threshold_usd NULLS FIRST, number_of_revisions NULLS FIRST
    ) = 1
)
