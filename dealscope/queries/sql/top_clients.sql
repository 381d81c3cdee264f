SELECT
    account_id,
    row_number() OVER (ORDER BY round(sum(amount) * 100) DESC, account_id)::INTEGER AS position,
    account_name, account_tier, sum(amount) AS lifetime_value
FROM stg_accounts JOIN stg_opportunities USING (account_id)
WHERE is_won = 1 AND amount IS NOT NULL
GROUP BY account_id, account_name, account_tier
QUALIFY "position" <= 20
