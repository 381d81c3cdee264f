SELECT
    opportunity_id,
    ['Unknown', 'TalentEdge', 'CreativeMotion', 'PulseMedia', 'BrandVault'][division_encoded + 2] AS division,
    ['Unknown', 'North America', 'Europe', 'India', 'Asia Pacific', 'Australia'][region_encoded + 2] AS region,
    if(deal_type_encoded > 0, d.deal_type, 'New Business') AS deal_type,
    ifnull(MAP {1: 'Junior', 3: 'Senior', 4: 'Director', 5: 'VP/Head'}[agent_seniority_level], 'Mid-level')
        AS seniority,
    4 - len([x FOR x IN [10, 20, 30] IF f.discount_pct < x])::INTEGER AS discount_grade,
    4 - len([x FOR x IN [10, 20, 30] IF d.discount_pct < x])::INTEGER AS discount_percent_grade,
    4 - len([x FOR x IN [1.1, 0.8, 0.5] IF deal_velocity_score > x])::INTEGER AS velocity_grade,
    4 - len([x FOR x IN [0.5, 0.4, 0.3] IF agent_trailing_12m_win_rate > x])::INTEGER AS agent_grade,
    4 - len([x FOR x IN [10, 21, 35] IF days_in_negotiation_stage < x])::INTEGER AS negotiation_grade,
    3 - len([x FOR x IN [0.6, 0.3] IF engagement_score > x])::INTEGER AS engagement_grade
FROM deal_features f JOIN stg_opportunities d USING (opportunity_id)
