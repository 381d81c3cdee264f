WITH compared AS (
    SELECT feature, value, ml_split FROM model_input_values JOIN deal_features USING (opportunity_id)
),
shares AS (
    SELECT
        feature,
        count(*) FILTER (ml_split = 'train') OVER so_far / nullif(count(*) FILTER (ml_split = 'train') OVER whole, 0)
        - count(*) FILTER (ml_split = 'score') OVER so_far / nullif(count(*) FILTER (ml_split = 'score') OVER whole, 0)
            AS gap
    FROM compared
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(value, 9))
)
SELECT
    feature,
    count(value) FILTER (ml_split = 'train') AS train_values,
    count(value) FILTER (ml_split = 'score') AS score_values,
    count(*) FILTER (ml_split = 'train' AND value IS NULL) AS train_nulls,
    count(*) FILTER (ml_split = 'score' AND value IS NULL) AS score_nulls,
    avg(value) FILTER (ml_split = 'train') AS train_mean,
    avg(value) FILTER (ml_split = 'score') AS score_mean,
    (SELECT max(abs(gap)) FROM shares WHERE shares.feature = compared.feature) AS ks_distance
FROM compared
GROUP BY feature
