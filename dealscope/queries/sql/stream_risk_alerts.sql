SELECT DISTINCT opportunity_id, prediction_date, owner_user_id, account_id, amount
FROM ml_predictions JOIN stg_opportunities USING (opportunity_id)
WHERE is_open = 1 AND probability_band = 'LOW'
