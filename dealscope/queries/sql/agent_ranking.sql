SELECT
    user_id, full_name, sum(is_won)::BIGINT AS won_deals, count(*) AS decided_deals,
    won_deals / decided_deals AS win_rate,
    rank() OVER (ORDER BY sum(is_won) / count(*) DESC) AS win_rate_rank,
    CASE WHEN win_rate > 0.6 THEN 'green' WHEN win_rate >= 0.35 THEN 'amber' ELSE 'red' END AS colour
FROM dim_user JOIN stg_opportunities ON owner_user_id = user_id AND is_won IN (0, 1)
GROUP BY user_id, full_name
HAVING won_deals >= 5
