WITH scores AS (
    SELECT false AS is_total, * FROM logged_scores
    UNION ALL SELECT true, NULL, score, is_won FROM logged_scores
)
SELECT
    is_total,
    model_version,
    sum(is_won)::BIGINT AS won_deals,
    sum(1 - is_won)::BIGINT AS lost_deals,
    (
        SELECT avg((sign(won.score - lost.score) + 1) / 2)
        FROM logged_scores won JOIN logged_scores lost ON won.is_won > lost.is_won
        WHERE s.is_total OR (won.model_version = s.model_version AND lost.model_version = s.model_version)
    ) AS roc_auc,
    min(score) AS min_score,
    median(score) AS median_score,
    avg(score) AS mean_score,
    max(score) AS max_score
FROM scores s
GROUP BY is_total, model_version
