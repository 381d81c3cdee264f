WITH classes AS (
    SELECT
        label,
        count(*) FILTER (is_won = class) AS support,
        count(*) FILTER ((score >= 0.38)::INTEGER = class) AS predicted,
        count(*) FILTER (is_won = class AND (score >= 0.38)::INTEGER = class) AS correct,
        correct / greatest(predicted, 1) AS "precision",
        correct / greatest(support, 1) AS recall,
        2 * correct / greatest(predicted + support, 1) AS f1
    FROM (VALUES ('Won', 1), ('Lost', 0)) labels (label, class) LEFT JOIN logged_scores ON true
    GROUP BY label
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', sum(COLUMNS('support|predicted|correct'))::BIGINT, avg(COLUMNS('precision|recall|f1'))
FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('support|predicted|correct'))::BIGINT,
       sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1)
FROM classes
