SELECT fiscal_year, sum(is_won)::BIGINT AS won_deals, sum(1 - is_won)::BIGINT AS lost_deals
FROM stg_opportunities
WHERE is_won IN (0, 1) AND fiscal_year IS NOT NULL
GROUP BY fiscal_year
