SELECT
    md5(user_id) AS user_sk,
    user_id,
    first_name || ' ' || last_name AS full_name,
    u.* EXCLUDE (user_id),
    coalesce(COLUMNS('^(total_closed_deals|total_won_deals|overall_win_rate|trailing_12m_win_rate)$'), 0) AS '\1',
    coalesce(COLUMNS('^(trailing_12m_closed_deals|current_open_deals)$'), 0) AS '\1',
    avg_deal_value_won,
    avg_days_to_close_won,
    coalesce(COLUMNS('^(win_rate_.*)$'), 0) AS '\1'
FROM stg_users u LEFT JOIN agent_performance ON agent_id = user_id
