SELECT
    md5(stage_history_id) AS stage_history_sk, opportunity_sk, account_sk, user_sk,
    strftime(stage_entered_date, '%Y%m%d')::INTEGER AS stage_entered_date_sk,
    stage_history_id, opportunity_id, from_stage, to_stage, stage_order, stage_entered_date, stage_exited_date,
    changed_by_user_id, days_in_stage, is_regression, division, region, is_won, is_open, fiscal_year, fiscal_quarter
FROM stg_stage_history LEFT JOIN keyed_deals USING (opportunity_id)
