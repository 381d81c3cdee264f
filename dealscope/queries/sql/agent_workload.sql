SELECT
    user_id, full_name, u.division, seniority_level, trailing_12m_win_rate,
    sum(1) FILTER (is_open = 1)::BIGINT AS open_deals,
    nullif(avg(is_won) FILTER (is_won IN (0, 1)), 0) AS win_rate,
    sum(amount) FILTER (is_won = 1) AS closed_revenue,
    avg(total_days_in_funnel) FILTER (is_won = 1) AS avg_days_to_close,
    count(*) FILTER (is_open = 1) > 30 AS is_overloaded,
    ['Needs coaching', 'Star performers', 'Urgent intervention', 'At risk of burnout'][
        1 + 2 * is_overloaded::INTEGER + (avg(is_won) FILTER (is_won IN (0, 1)) > 0.6)::INTEGER
    ] AS quadrant
FROM dim_user u LEFT JOIN stg_opportunities ON owner_user_id = user_id
GROUP BY user_id, full_name, u.division, seniority_level, trailing_12m_win_rate
