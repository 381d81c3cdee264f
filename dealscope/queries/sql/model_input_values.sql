SELECT opportunity_id, target_is_won, feature, value::DOUBLE AS value
FROM deal_features
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (
        opportunity_id, opportunity_sk, fiscal_year, fiscal_quarter, ml_split, target_is_won,
        deal_value_raw, deal_complexity_score
    )))
)
