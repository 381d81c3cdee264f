WITH cleaned AS (
    SELECT
        upper(trim(stage_history_id, ' ')) AS stage_history_id,
        upper(trim(opportunity_id, ' ')) AS opportunity_id,
        trim(from_stage, ' ') AS from_stage,
        trim(to_stage, ' ') AS to_stage,
        try_cast(regexp_extract(stage_entered_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS stage_entered_date,
        try_cast(regexp_extract(stage_exited_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS stage_exited_date,
        days_in_stage,
        upper(trim(changed_by_user_id, ' ')) AS changed_by_user_id,
        coalesce(is_regression, 0) AS is_regression
    FROM (
        SELECT * FROM crm_stage_history
        QUALIFY row_number() OVER (
            PARTITION BY upper(trim(stage_history_id, ' '))
            ORDER BY
                stage_entered_date DESC NULLS FIRST, stage_history_id NULLS FIRST, opportunity_id NULLS FIRST,
                from_stage NULLS FIRST, to_stage NULLS FIRST, stage_exited_date NULLS FIRST,
                days_in_stage NULLS FIRST, changed_by_user_id NULLS FIRST, is_regression NULLS FIRST
        ) = 1
    )
)
SELECT
    * REPLACE (
        CAST(coalesce(days_in_stage, coalesce(stage_exited_date, DATE '2024-12-31') - stage_entered_date) AS INTEGER)
        AS days_in_stage
    ),
    CASE to_stage
        WHEN 'Lead' THEN 1 WHEN 'Qualified Lead' THEN 2 WHEN 'Opportunity' THEN 3 WHEN 'Negotiation' THEN 4
        WHEN 'Closed Won' THEN 5 WHEN 'Closed Lost' THEN 5 ELSE 0
    END AS stage_order
FROM cleaned
