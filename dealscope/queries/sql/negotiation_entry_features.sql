WITH entries AS (
    SELECT d.*, entry_date
    FROM stg_opportunities d
    JOIN (
        SELECT opportunity_id, min(stage_entered_date) AS entry_date
        FROM stg_stage_history WHERE to_stage = 'Negotiation' AND stage_entered_date IS NOT NULL GROUP BY ALL
    ) USING (opportunity_id)
),
own AS (
    SELECT e.opportunity_id, count(activity_id) AS total_activities,
           avg(is_positive_outcome) AS positive_activity_ratio,
           avg((activity_date >= entry_date - 14)::INTEGER) AS engagement_score,
           min(entry_date - activity_date)::INTEGER AS days_since_last_activity
    FROM entries e LEFT JOIN stg_activities a ON a.opportunity_id = e.opportunity_id AND activity_date < entry_date
    GROUP BY e.opportunity_id
),
agent AS (
    SELECT e.opportunity_id, avg(h.is_won) AS agent_trailing_12m_win_rate
    FROM entries e JOIN stg_opportunities h USING (owner_user_id)
    WHERE h.opportunity_id != e.opportunity_id AND h.is_won IN (0, 1)
        AND h.close_date_actual < entry_date AND h.close_date_actual >= entry_date - INTERVAL 12 MONTH
    GROUP BY e.opportunity_id
),
client AS (
    SELECT e.opportunity_id, count(*) AS closed, avg(h.is_won) AS client_win_rate,
           min(entry_date - h.close_date_actual)::INTEGER AS client_days_since_last_deal
    FROM entries e JOIN stg_opportunities h USING (account_id)
    WHERE h.opportunity_id != e.opportunity_id AND h.is_won IN (0, 1) AND h.close_date_actual < entry_date
    GROUP BY e.opportunity_id
)
SELECT
    opportunity_id, entry_date, fiscal_year, is_won, (entry_date - created_date)::INTEGER AS days_in_funnel,
    total_activities, positive_activity_ratio, engagement_score, days_since_last_activity,
    (
        SELECT coalesce(sum(is_regression), 0)::BIGINT
        FROM stg_stage_history WHERE opportunity_id = e.opportunity_id AND stage_entered_date < entry_date
    ) AS stage_regression_count,
    agent_trailing_12m_win_rate, ifnull(closed, 0) AS client_closed_deals, client_win_rate, client_days_since_last_deal
FROM entries e
JOIN own USING (opportunity_id)
LEFT JOIN agent USING (opportunity_id)
LEFT JOIN client USING (opportunity_id)
