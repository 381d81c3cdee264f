WITH fields AS (
    SELECT DISTINCT
        *,
        try_cast(regexp_extract(response_text, '(?i)PROBABILITY:[\s\v]*(\d+(\.\d+)?)', 1) AS DOUBLE) AS number,
        regexp_extract(response_text, '(?is)REASONING:[\s\v]*(.*?)(\n[a-z]+:|\z)', 1) AS labelled
    FROM llm_responses
    WHERE response_text IS NOT NULL
),
scaled AS (
    SELECT *, least(greatest(
        least(ifnull(number, 0.5), 100)::DECIMAL(18, 12) * if(number > 1, 0.01, 1), 0.01
    ), 0.99) AS p
    FROM fields
)
SELECT
    request_id, opportunity_id, requested_at,
    requested_at::DATE AS prediction_date,
    round(p, 4)::DOUBLE AS llm_win_probability,
    CASE WHEN p < 0.4 THEN 'LOW' WHEN p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS llm_probability_band,
    regexp_replace(
        if(regexp_matches(response_text, '(?is)REASONING:.'), labelled, response_text), '^[\s\v]+|[\s\v]+$', '', 'g'
    )[:1000] AS llm_reasoning,
    model_name AS llm_model_used,
    response_text[:500] AS raw_llm_response,
    row_number() OVER (PARTITION BY opportunity_id ORDER BY requested_at DESC, request_id DESC) = 1 AS is_latest
FROM scaled
