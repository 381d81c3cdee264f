SELECT
    account_id, year, c.position, account_name, count(*) AS decided_deals,
    nullif(sum(is_won), 0)::BIGINT AS won_deals, won_deals / decided_deals AS win_rate
FROM top_clients c JOIN dated_decisions USING (account_id)
WHERE c.position <= 5
GROUP BY account_id, year, c.position, account_name
