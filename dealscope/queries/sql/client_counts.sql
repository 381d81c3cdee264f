SELECT
    ['both', 'division', 'region', 'total'][1 + grouping(division, region)] AS sliced_by,
    division,
    region,
    count(*) AS deals,
    count(DISTINCT [account_id]) AS all_clients,
    count(DISTINCT [account_id]) FILTER (is_open = 1) AS open_clients,
    count(DISTINCT [account_id]) FILTER (is_open = 1 AND days_since_last_activity >= 90) AS at_risk_clients
FROM stg_opportunities LEFT JOIN deal_activity_summary USING (opportunity_id)
GROUP BY CUBE (division, region)
