WITH moves AS (
    SELECT opportunity_id, prediction_date, win_probability,
           lag(win_probability) OVER (PARTITION BY opportunity_id ORDER BY prediction_date) AS previous_probability
    FROM daily_predictions
)
SELECT m.*, win_probability - previous_probability AS probability_change, to_stage AS stage, stage_entered_date
FROM moves m
LEFT JOIN stg_stage_history h ON h.opportunity_id = m.opportunity_id AND stage_entered_date <= prediction_date
QUALIFY row_number() OVER (
    PARTITION BY m.opportunity_id, prediction_date
    ORDER BY stage_entered_date DESC, stage_order DESC, stage_history_id DESC
) = 1
