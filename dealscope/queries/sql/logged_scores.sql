SELECT model_version, win_probability AS score, is_won
FROM stg_opportunities JOIN latest_predictions USING (opportunity_id)
WHERE is_won IN (0, 1) AND fiscal_year >= 2023
