"""Explain deal scores as additive feature contributions (Shapley values) in log-odds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.grading import probability_band
from dealscope.functions.sql import label_decode, literal, map_values
from dealscope.learning.ensemble import Ensemble
from dealscope.learning.profiling import OUTCOMES
from dealscope.operators.frames import summarise
from dealscope.operators.ordering import first_per_key

# Win probability of a typical deal, keyed by label.
TYPICAL_PROBABILITY = {1: 0.85, 0: 0.35}
NUM_TOP_FACTORS = 3


def with_contributions(features: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``win_probability`` and the ``contributions`` array to each feature row."""
    return features.withColumns(
        {
            "win_probability": model.probability_column(),
            "contributions": model.contributions_column(),
        }
    )


def deal_contributions(
    features: DataFrame, model: Ensemble, *extra_cols: str
) -> DataFrame:
    """Return one row per deal and feature. ``base_value`` plus a deal's contributions equals its log-odds."""
    stack_args = ", ".join(
        f"'{name}', double({name}), contributions[{i}]"
        for i, name in enumerate(model.inputs)
    )
    return (
        with_contributions(features, model)
        .selectExpr(
            "*",
            f"stack({len(model.inputs)}, {stack_args}) AS (feature, feature_value, contribution)",
        )
        .selectExpr(
            "opportunity_id",
            "feature",
            "ml_split",
            "feature_value",
            "contribution",
            f"{literal(model.base_value)} AS base_value",
            "win_probability",
            *extra_cols,
        )
    )


def feature_importance(contributions: DataFrame) -> DataFrame:
    """Rank features by their mean absolute contribution."""
    means = summarise(
        contributions,
        "feature",
        mean_abs_contribution="avg(abs(contribution))",
        base_value="max(base_value)",
        test_deals="count(*)",
    )
    return means.selectExpr(
        "feature",
        "mean_abs_contribution",
        "row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS importance_rank",
        "base_value",
        "test_deals",
    )


def example_waterfalls(features: DataFrame, model: Ensemble) -> DataFrame:
    """Return waterfall chart data for a typical won deal and a typical lost deal.

    Contributions accumulate from the base value to the deal's log-odds, in descending order of magnitude.
    """
    scored = features.filter("target_is_won IN (0, 1)").withColumn(
        "_probability", model.probability_column()
    )
    distance = f"abs(_probability - {map_values('target_is_won', TYPICAL_PROBABILITY)})"
    examples = first_per_key(
        scored, ["target_is_won"], [distance, "fiscal_year", "opportunity_id"]
    )
    window_spec = "PARTITION BY target_is_won ORDER BY abs(contribution) DESC, feature"
    return deal_contributions(examples, model, "target_is_won").selectExpr(
        f"{label_decode('target_is_won', OUTCOMES)} AS example",
        "feature",
        "opportunity_id",
        "win_probability",
        f"row_number() OVER ({window_spec}) AS position",
        "feature_value",
        "contribution",
        "base_value",
        f"base_value + sum(contribution) OVER ({window_spec}) AS running_total",
    )


def predict_deals(features: DataFrame, model: Ensemble, threshold: float) -> DataFrame:
    """Return each deal's win probability, predicted class, probability band and top positive and negative factors."""
    return with_contributions(features, model).selectExpr(
        "opportunity_id",
        "round(win_probability, 6) AS win_probability",
        f"win_probability >= {literal(threshold)} AS win_predicted",
        f"{probability_band('win_probability')} AS probability_band",
        f"{top_factors(model.inputs, +1)} AS top_positive_factors",
        f"{top_factors(model.inputs, -1)} AS top_negative_factors",
    )


def top_factors(inputs: tuple[str, ...], sign: int) -> str:
    """Build a SQL expression listing the features with the largest ``contributions`` of the given sign.

    Sorting happens within each row, so no shuffle is needed.
    """
    names = f"array({', '.join(map(literal, inputs))})"
    factors = f"zip_with(contributions, {names}, (amount, name) -> struct({-sign} * amount AS pull, name AS name))"
    top_factors_expr = f"slice(sort_array(filter({factors}, factor -> factor.pull < 0)), 1, {NUM_TOP_FACTORS})"
    return f"array_join({top_factors_expr}.name, ', ')"
