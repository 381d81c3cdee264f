WITH RECURSIVE above (member, leader) AS (
    SELECT user_id, user_id FROM stg_users
    UNION
    SELECT member, manager.user_id
    FROM above JOIN stg_users u ON u.user_id = leader JOIN stg_users manager ON manager.user_id = u.manager_id
),
chains AS (
    SELECT member AS user_id, max(leader) FILTER (manager.user_id IS NULL) AS top_user_id,
           if(top_user_id IS NULL, NULL, count(*) - 1)::INTEGER AS depth
    FROM above JOIN stg_users u ON u.user_id = leader LEFT JOIN stg_users manager ON manager.user_id = u.manager_id
    GROUP BY member
)
SELECT
    user_id, top_user_id, depth,
    count(DISTINCT member) AS team_size,
    count(*) FILTER (is_open = 1) AS open_deals,
    coalesce(sum(amount) FILTER (is_open = 1), 0) AS open_value,
    count(*) FILTER (is_won = 1) AS won_deals,
    count(*) FILTER (is_won = 0) AS lost_deals
FROM chains JOIN above ON leader = user_id LEFT JOIN stg_opportunities ON owner_user_id = member
GROUP BY ALL
