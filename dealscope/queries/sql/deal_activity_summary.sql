SELECT
    opportunity_id,
    count(*) AS total_activities,
    sum(is_positive_outcome)::BIGINT AS total_positive_activities,
    sum(is_negative_outcome)::BIGINT AS total_negative_activities,
    avg(is_positive_outcome) AS positive_activity_ratio,
    coalesce(max(activity_date), DATE '1900-01-01') AS last_activity_date,
    coalesce(DATE '2024-12-31' - max(activity_date), 999)::INTEGER AS days_since_last_activity,
    count(*) FILTER (activity_date >= DATE '2024-12-17') AS activities_last_14_days,
    activities_last_14_days / total_activities AS engagement_score,
    count(*) FILTER (activity_type = 'In-Person Meeting') AS total_meetings,
    count(*) FILTER (activity_type = 'Phone Call') AS total_calls,
    count(*) FILTER (activity_type = 'Email') AS total_emails
FROM stg_activities
GROUP BY opportunity_id
