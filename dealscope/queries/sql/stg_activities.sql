WITH cleaned AS (
    SELECT
        upper(trim(activity_id, ' ')) AS activity_id,
        upper(trim(opportunity_id, ' ')) AS opportunity_id,
        upper(trim(user_id, ' ')) AS user_id,
        trim(activity_type, ' ') AS activity_type,
        trim(subject, ' ') AS subject,
        try_cast(regexp_extract(activity_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS activity_date,
        try_cast(
            round(try_cast(regexp_extract(duration_minutes, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE)) AS INTEGER
        ) AS duration_minutes,
        trim(outcome, ' ') AS outcome,
        coalesce(is_outbound, 1) AS is_outbound,
        coalesce(days_since_deal_created, 0) AS days_since_deal_created
    FROM (
        SELECT * FROM crm_activities
        QUALIFY row_number() OVER (
            PARTITION BY upper(trim(activity_id, ' '))
            ORDER BY
                activity_date DESC NULLS FIRST, activity_id NULLS FIRST, opportunity_id NULLS FIRST,
                user_id NULLS FIRST, activity_type NULLS FIRST, subject NULLS FIRST,
                duration_minutes NULLS FIRST, outcome NULLS FIRST, is_outbound NULLS FIRST,
                days_since_deal_created NULLS FIRST
        ) = 1
    )
)
SELECT
    *,
    if(contains(lower(outcome), 'positive'), 1, 0) AS is_positive_outcome,
    if(contains(lower(outcome), 'negative'), 1, 0) AS is_negative_outcome
FROM cleaned
