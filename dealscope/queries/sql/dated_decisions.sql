SELECT *, year(created_date)::INTEGER AS year
FROM stg_opportunities
WHERE is_won IN (0, 1) AND year(created_date) BETWEEN 2015 AND 2025
