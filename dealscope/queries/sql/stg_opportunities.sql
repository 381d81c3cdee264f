WITH cleaned AS (
    SELECT
        upper(trim(opportunity_id, ' ')) AS opportunity_id,
        trim(opportunity_name, ' ') AS opportunity_name,
        upper(trim(account_id, ' ')) AS account_id,
        upper(trim(primary_contact_id, ' ')) AS primary_contact_id,
        upper(trim(owner_user_id, ' ')) AS owner_user_id,
        CASE upper(trim(division, ' '))
            WHEN 'TALENTEDGE' THEN 'TalentEdge'
            WHEN 'CREATIVEMOTION' THEN 'CreativeMotion'
            WHEN 'PULSEMEDIA' THEN 'PulseMedia'
            WHEN 'BRANDVAULT' THEN 'BrandVault'
            ELSE trim(division, ' ')
        END AS division,
        upper(trim(region, ' ')) AS region,
        trim(deal_type, ' ') AS deal_type,
        trim(lead_source, ' ') AS lead_source,
        trim(stage, ' ') AS stage,
        amount,
        coalesce(discount_pct, 0) AS discount_pct,
        probability_manual,
        try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date,
        try_cast(regexp_extract(expected_close_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS expected_close_date,
        try_cast(regexp_extract(close_date_actual, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS close_date_actual,
        is_won,
        trim(lost_reason, ' ') AS lost_reason,
        coalesce(is_renewal, 0) AS is_renewal,
        fiscal_year,
        trim(fiscal_quarter, ' ') AS fiscal_quarter,
        coalesce(is_open, 0) AS is_open
    FROM (
        SELECT * FROM crm_opportunities
        QUALIFY row_number() OVER (
            PARTITION BY upper(trim(opportunity_id, ' '))
            ORDER BY
                created_date DESC NULLS FIRST, opportunity_id NULLS FIRST, opportunity_name NULLS FIRST,
                account_id NULLS FIRST, primary_contact_id NULLS FIRST, owner_user_id NULLS FIRST,
                division NULLS FIRST, region NULLS FIRST, deal_type NULLS FIRST, lead_source NULLS FIRST,
                stage NULLS FIRST, amount NULLS FIRST, discount_pct NULLS FIRST, probability_manual NULLS FIRST,
                expected_close_date NULLS FIRST, close_date_actual NULLS FIRST, is_won NULLS FIRST,
                lost_reason NULLS FIRST, is_renewal NULLS FIRST, fiscal_year NULLS FIRST,
                fiscal_quarter NULLS FIRST, is_open NULLS FIRST
        ) = 1
    )
)
SELECT
    *,
    CAST(coalesce(close_date_actual, DATE '2024-12-31') - created_date AS INTEGER) AS total_days_in_funnel,
    CAST(DATE '2024-12-31' - expected_close_date AS INTEGER) AS days_overdue
FROM cleaned
