WITH vectors AS (
    SELECT opportunity_id, is_won, embedding::DOUBLE[] AS v
    FROM stg_opportunities JOIN deal_embeddings USING (opportunity_id)
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
pairs AS (
    SELECT q.opportunity_id, c.opportunity_id AS neighbour_id, c.is_won AS neighbour_is_won,
           list_cosine_similarity(q.v, c.v) AS similarity
    FROM vectors q JOIN vectors c ON q.is_won IS NULL AND c.is_won IS NOT NULL
)
SELECT
    opportunity_id,
    row_number() OVER (PARTITION BY opportunity_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER
        AS neighbour_rank,
    neighbour_id, neighbour_is_won, similarity
FROM pairs
QUALIFY neighbour_rank <= 12
