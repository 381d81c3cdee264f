SELECT
    opportunity_sk, account_sk, user_sk, created_date_sk, expected_close_date_sk, close_date_sk,
    opportunity_id, opportunity_name, d.division, d.region, deal_type, lead_source, stage, lost_reason,
    fiscal_year, fiscal_quarter, 'USD' AS currency_code, amount, discount_pct, probability_manual,
    is_won, is_renewal, is_open, total_days_in_funnel, days_overdue,
    (expected_close_date - DATE '2024-12-31')::INTEGER AS days_until_expected_close,
    if(is_open = 1 AND expected_close_date < DATE '2024-12-31', 1, 0) AS is_overdue,
    if(quarter(created_date + 14) != quarter(created_date), 1, 0) AS is_fiscal_quarter_end_period,
    ifnull(trailing_12m_win_rate, 0) AS agent_trailing_12m_win_rate,
    ifnull(seniority_level, 2) AS agent_seniority_level,
    ifnull(current_open_deals, 0) AS agent_current_open_deals,
    (
        SELECT ifnull(avg(is_won), 0) FROM stg_opportunities
        WHERE owner_user_id = d.owner_user_id AND division = d.division
            AND division IN ('TalentEdge', 'CreativeMotion', 'PulseMedia', 'BrandVault')
    ) AS agent_win_rate_this_division,
    if(u.division = d.division, 1, 0) AS is_vertical_specialist,
    ifnull(client_win_rate, 0) AS client_win_rate,
    ifnull(client_is_new, 1) AS client_is_new,
    ifnull(total_lifetime_value, 0) AS client_total_lifetime_value,
    days_since_last_closed_deal AS client_days_since_last_deal,
    ifnull(total_activities, 0) AS total_activities,
    days_since_last_activity,
    ifnull(engagement_score, 0) AS engagement_score,
    ifnull(positive_activity_ratio, 0) AS positive_activity_ratio,
    coalesce(COLUMNS('^(line_item_count|deal_complexity_score|has_.*)$'), 0) AS '\1',
    coalesce(COLUMNS('^(days_in_.*_stage|stage_regression_count)$'), 0) AS '\1',
    (SELECT ifnull(max(number_of_revisions), 0) FROM stg_contracts WHERE opportunity_id = d.opportunity_id)
        AS contract_revision_count
FROM keyed_deals d
LEFT JOIN deal_activity_summary USING (opportunity_id)
LEFT JOIN deal_line_item_summary USING (opportunity_id)
LEFT JOIN deal_stage_durations USING (opportunity_id)
LEFT JOIN client_deal_history USING (account_id)
LEFT JOIN agent_performance ON agent_id = owner_user_id
LEFT JOIN stg_users u ON user_id = owner_user_id
