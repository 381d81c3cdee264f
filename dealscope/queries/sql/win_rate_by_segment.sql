WITH segments (segment, code, is_won) AS (
    SELECT 'division', division_encoded, target_is_won FROM deal_features
    UNION ALL SELECT 'seniority', agent_seniority_level, target_is_won FROM deal_features
),
labels (segment, code, label) AS (
    VALUES ('division', 0, 'TalentEdge'), ('division', 1, 'CreativeMotion'), ('division', 2, 'PulseMedia'),
           ('division', 3, 'BrandVault'), ('seniority', 1, 'Junior'), ('seniority', 2, 'Mid'),
           ('seniority', 3, 'Senior'), ('seniority', 4, 'Director'), ('seniority', 5, 'VP/Head')
)
SELECT segment, code, label, count(*) AS deals, avg(is_won) AS win_rate
FROM segments LEFT JOIN labels USING (segment, code)
WHERE is_won IS NOT NULL
GROUP BY ALL
