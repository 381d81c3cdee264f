SELECT
    sum(1)::BIGINT AS deals_compared,
    sum(1) FILTER (models_agree)::BIGINT AS agreeing_deals,
    agreeing_deals / deals_compared AS agreement_rate,
    sum(1) FILTER (disagreement_flag)::BIGINT AS high_disagreement_deals,
    avg(probability_delta) AS avg_delta,
    max(probability_delta) AS max_delta
FROM model_comparison
