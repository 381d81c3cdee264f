WITH closed AS (SELECT * FROM stg_opportunities WHERE is_won IS NOT NULL),
totals AS (
    SELECT owner_user_id, count(*) AS n, sum(is_won)::BIGINT AS won,
           avg(amount) FILTER (is_won = 1) AS deal_value, avg(total_days_in_funnel) FILTER (is_won = 1) AS speed
    FROM closed GROUP BY ALL
),
recent AS (
    SELECT owner_user_id, count(*) AS n, sum(is_won)::BIGINT AS won
    FROM closed WHERE close_date_actual >= DATE '2023-12-31' GROUP BY ALL
),
rates AS (SELECT owner_user_id AS agent, division, sum(is_won) / count(*) AS rate FROM closed GROUP BY ALL)
SELECT
    t.owner_user_id AS agent_id,
    t.n AS total_closed_deals,
    t.won AS total_won_deals,
    t.won / t.n AS overall_win_rate,
    coalesce(r.n, 0) AS trailing_12m_closed_deals,
    coalesce(r.won, 0) AS trailing_12m_won_deals,
    r.won / r.n AS trailing_12m_win_rate,
    deal_value AS avg_deal_value_won,
    speed AS avg_days_to_close_won,
    (SELECT count(*) FROM stg_opportunities WHERE owner_user_id = t.owner_user_id AND is_open = 1)
        AS current_open_deals,
    (SELECT rate FROM rates WHERE agent = t.owner_user_id AND division = 'TalentEdge') AS win_rate_talentedge,
    (SELECT rate FROM rates WHERE agent = t.owner_user_id AND division = 'CreativeMotion') AS win_rate_creativemotion,
    (SELECT rate FROM rates WHERE agent = t.owner_user_id AND division = 'PulseMedia') AS win_rate_pulsemedia,
    (SELECT rate FROM rates WHERE agent = t.owner_user_id AND division = 'BrandVault') AS win_rate_brandvault
FROM totals t LEFT JOIN recent r USING (owner_user_id)
