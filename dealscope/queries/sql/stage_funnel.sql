WITH funnel AS (
    SELECT stage_order AS position, stage, nullif(count(stage_history_id), 0) AS reached,
           nullif(count(DISTINCT opportunity_id), 0) AS distinct_deals
    FROM (VALUES (1, 'Lead'), (2, 'Qualified Lead'), (3, 'Opportunity'), (4, 'Negotiation')) stages (stage_order, stage)
    LEFT JOIN stg_stage_history USING (stage_order)
    GROUP BY stage_order, stage
    UNION ALL
    SELECT 5, 'Closed Won', nullif(count(*), 0), nullif(count(*), 0) FROM stg_opportunities WHERE is_won = 1
)
SELECT this.*, this.reached / earlier.reached AS conversion
FROM funnel this LEFT JOIN funnel earlier ON earlier.position = this.position - 1
