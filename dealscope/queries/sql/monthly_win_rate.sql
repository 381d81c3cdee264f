SELECT
    division, date_trunc('month', created_date)::DATE AS month_start, count(*) AS decided_deals,
    nullif(sum(is_won), 0)::BIGINT AS won_deals, won_deals / decided_deals AS win_rate
FROM dated_decisions
GROUP BY division, month_start
