SELECT
    opportunity_id, opportunity_sk, fiscal_year, fiscal_quarter,
    if(is_won + fiscal_year IS NULL, if(is_open = 1, 'score', NULL), if(fiscal_year < 2023, 'train', 'test'))
        AS ml_split,
    is_won AS target_is_won,
    ln(1 + if(amount > 0, amount, 0)) AS deal_value_log,
    amount AS deal_value_raw,
    f.discount_pct / 100 AS discount_pct,
    if(f.discount_pct = 0, 0, 1 + (f.discount_pct > 5)::INT + (f.discount_pct > 15)::INT + (f.discount_pct > 25)::INT)
        AS discount_risk_score,
    amount / nullif(avg_deal_value, 0) AS deal_size_relative_to_client_avg,
    ifnull(list_position(['New', 'Renewal', 'Upsell', 'Cross-sell'], deal_type), 0) - 1 AS deal_type_encoded,
    ifnull(list_position(['TalentEdge', 'CreativeMotion', 'PulseMedia', 'BrandVault'], division), 0) - 1
        AS division_encoded,
    ifnull(list_position(['NA', 'EU', 'IN', 'APAC', 'AU'], region), 0) - 1 AS region_encoded,
    is_renewal, total_days_in_funnel, days_in_negotiation_stage, days_in_opportunity_stage,
    (SELECT month(created_date)::INTEGER FROM stg_opportunities WHERE opportunity_id = f.opportunity_id)
        AS created_month,
    is_fiscal_quarter_end_period, line_item_count, deal_complexity_score, has_usage_rights, has_minimum_guarantee,
    (
        SELECT median(total_days_in_funnel) FROM stg_opportunities
        WHERE division = f.division AND is_won IS NOT NULL AND total_days_in_funnel > 0
    ) / nullif(total_days_in_funnel, 0) AS deal_velocity_score,
    agent_trailing_12m_win_rate, agent_seniority_level, agent_current_open_deals, agent_win_rate_this_division,
    is_vertical_specialist, client_win_rate, client_is_new, client_days_since_last_deal,
    ifnull(account_tier, 3) AS account_tier,
    total_activities, days_since_last_activity, engagement_score, positive_activity_ratio,
    stage_regression_count, contract_revision_count
FROM fact_opportunities f
LEFT JOIN (SELECT account_sk, account_tier, avg_deal_value FROM dim_account) USING (account_sk)
