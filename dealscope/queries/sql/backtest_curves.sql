SELECT DISTINCT
    score,
    sum(is_won) OVER (ORDER BY score DESC)::BIGINT AS tp,
    sum(1 - is_won) OVER (ORDER BY score DESC)::BIGINT AS fp,
    tp / nullif(sum(is_won) OVER (), 0) AS recall,
    fp / nullif(sum(1 - is_won) OVER (), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision,
    avg(is_won) OVER () AS baseline
FROM logged_scores
