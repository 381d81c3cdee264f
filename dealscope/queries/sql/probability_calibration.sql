WITH judged AS (
    SELECT amount, is_won, win_probability, probability_manual
    FROM stg_opportunities
    JOIN latest_predictions USING (opportunity_id)
    WHERE is_won IN (0, 1) AND probability_manual BETWEEN 0 AND 100
),
claims AS (
    SELECT 'model' AS source, win_probability AS p, amount, is_won FROM judged
    UNION ALL SELECT 'owner', probability_manual / 100, amount, is_won FROM judged
),
binned AS (
    SELECT *, len(list_filter(range(1, 10), lambda tenth: p >= tenth / 10))::INTEGER AS bin FROM claims
)
SELECT
    source, bin, count(*) AS deals, avg(p) AS mean_probability, avg(is_won) AS won_share,
    avg((p - is_won) * (p - is_won)) AS brier_score,
    sum(amount * p) AS weighted_value,
    sum(amount) FILTER (is_won = 1) AS won_value
FROM binned
GROUP BY source, ROLLUP (bin)
