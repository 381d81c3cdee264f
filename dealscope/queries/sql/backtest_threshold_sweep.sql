WITH sweep AS (
    SELECT
        range::INTEGER AS threshold_pct,
        count(*) FILTER (is_won = 1 AND score >= range / 100) AS tp,
        count(*) FILTER (is_won = 0 AND score >= range / 100) AS fp,
        count(*) FILTER (is_won = 1 AND score < range / 100) AS fn,
        count(*) FILTER (is_won = 0 AND score < range / 100) AS tn,
        tp / greatest(tp + fp, 1) AS precision,
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        50 * fn + fp AS cost
    FROM range(5, 96) LEFT JOIN logged_scores ON true
    GROUP BY range
)
SELECT
    *,
    threshold_pct = (SELECT threshold_pct FROM sweep ORDER BY f1 DESC, threshold_pct LIMIT 1) AS is_best_f1,
    threshold_pct = (SELECT threshold_pct FROM sweep ORDER BY cost, threshold_pct LIMIT 1) AS is_best_cost
FROM sweep
