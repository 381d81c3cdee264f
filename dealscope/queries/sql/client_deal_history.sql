WITH totals AS (
    SELECT account_id, count(*) AS ever, sum(is_won)::BIGINT AS won,
           sum(if(is_won = 1, amount, 0)) AS lifetime, avg(amount) AS usual
    FROM stg_opportunities WHERE is_won IS NOT NULL GROUP BY ALL
)
SELECT
    account_id,
    ever AS total_deals_ever,
    won AS total_won_deals,
    won / ever AS client_win_rate,
    (won = 0)::INTEGER AS client_is_new,
    lifetime AS total_lifetime_value,
    usual AS avg_deal_value,
    (
        SELECT (DATE '2024-12-31' - max(close_date_actual))::INTEGER
        FROM stg_opportunities WHERE account_id = t.account_id AND is_won IS NOT NULL
    ) AS days_since_last_closed_deal,
    (SELECT count(*) FROM stg_opportunities WHERE account_id = t.account_id AND is_open = 1) AS total_active_deals,
    (
        SELECT division FROM stg_opportunities WHERE account_id = t.account_id
        GROUP BY division ORDER BY count(*) DESC, division NULLS LAST LIMIT 1
    ) AS most_common_division,
    (
        SELECT region FROM stg_opportunities WHERE account_id = t.account_id
        GROUP BY region ORDER BY count(*) DESC, region NULLS LAST LIMIT 1
    ) AS client_preferred_region
FROM totals t
