SELECT f.* REPLACE (
    if(d.deal_type = 'New Business', 0, deal_type_encoded) AS deal_type_encoded,
    ifnull(
        list_position(['NORTH AMERICA', 'EUROPE', 'INDIA', 'ASIA PACIFIC', 'AUSTRALIA'], d.region) - 1, region_encoded
    ) AS region_encoded,
    if(lower(u.division) = lower(d.division), 1, 0) AS is_vertical_specialist
)
FROM deal_features f
JOIN stg_opportunities d USING (opportunity_id)
LEFT JOIN stg_users u ON user_id = owner_user_id
