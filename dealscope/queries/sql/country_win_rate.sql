SELECT
    country,
    sum(1) FILTER (is_won = 1)::BIGINT AS won_deals,
    sum(1) FILTER (is_won IN (0, 1))::BIGINT AS decided_deals,
    sum(1) FILTER (is_open = 1)::BIGINT AS open_deals,
    won_deals / decided_deals AS win_rate
FROM stg_opportunities LEFT JOIN stg_accounts USING (account_id)
GROUP BY country
