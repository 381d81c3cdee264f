"""Profile the training data: class balance, feature distributions, missing values, correlations and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from dealscope.functions.sql import label_decode, label_encode, literal, is_in
from dealscope.operators.correlation import pairwise_correlations
from dealscope.operators.frames import create_literal_df, summarise
from dealscope.operators.joins import lookup_join
from dealscope.operators.ordering import running_totals
from dealscope.operators.quantiles import exact_quantiles
from dealscope.plans.features import MODEL_INPUTS, SKETCH_ACCURACY
from dealscope.settings import Settings
from dealscope.vocabulary import DIVISIONS, SENIORITY_LABELS

# The features expected to best separate won deals from lost deals.
KEY_FEATURES = (
    "deal_value_log",
    "discount_pct",
    "total_days_in_funnel",
    "days_in_negotiation_stage",
    "agent_trailing_12m_win_rate",
    "client_win_rate",
    "engagement_score",
    "days_since_last_activity",
    "stage_regression_count",
    "deal_velocity_score",
    "line_item_count",
    "contract_revision_count",
)
OUTCOMES = ("Lost", "Won")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HIGH_CORRELATION_THRESHOLD = 0.75


def split_sizes(features: DataFrame) -> DataFrame:
    """Return the size and class balance of each split, plus an ``all`` total row."""
    counts = {
        "deals": "count(*)",
        "labelled_deals": "count(target_is_won)",
        "unlabelled_deals": "count_if(target_is_won IS NULL)",
        "won_deals": "count_if(target_is_won = 1)",
        "lost_deals": "count_if(target_is_won = 0)",
    }
    splits = summarise(
        features, "coalesce(ml_split, 'unassigned') AS ml_split", **counts
    )
    return splits.unionByName(
        summarise(features, ml_split="'all'", **counts)
    ).selectExpr(
        "*",
        "try_divide(won_deals, labelled_deals) AS won_share",
        "try_divide(lost_deals, won_deals) AS lost_per_won",
    )


def outcomes_by_fiscal_year(deals: DataFrame) -> DataFrame:
    """Count won and lost deals per fiscal year to show drift in the class balance."""
    closed_deals = deals.filter("is_won IN (0, 1) AND fiscal_year IS NOT NULL")
    return summarise(
        closed_deals,
        "fiscal_year",
        won_deals="count_if(is_won = 1)",
        lost_deals="count_if(is_won = 0)",
    )


def win_rate_by_segment(
    deals: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the win rate of closed deals by division and by owner seniority."""
    owner_levels = users.selectExpr("user_id AS owner_user_id", "seniority_level")
    seniority = f"coalesce(seniority_level, {settings.defaults.seniority_level})"
    segments = lookup_join(
        deals.filter("is_won IS NOT NULL"), owner_levels, "owner_user_id"
    ).selectExpr(
        f"stack(2, 'division', {label_encode('division', DIVISIONS)}, 'seniority', {seniority}) AS (segment, code)",
        "is_won",
    )
    label = f"IF(segment = 'division', {label_decode('code', DIVISIONS)}, {label_decode('code', SENIORITY_LABELS, first=1)})"
    return summarise(
        segments,
        "segment",
        "code",
        label=label,
        deals="count(*)",
        win_rate="avg(is_won)",
    )


def feature_distributions(features: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of the key features by outcome, with the gap between the two medians."""
    box_stats = exact_quantiles(
        _unpivot_by_outcome(features, KEY_FEATURES),
        "value",
        ["feature", "outcome"],
        **QUARTILES,
    )
    lost_median, won_median = (
        f"max(IF(outcome = '{name}', median, NULL)) OVER (PARTITION BY feature)"
        for name in OUTCOMES
    )
    return _fill_missing_outcomes(box_stats, KEY_FEATURES).selectExpr(
        "*", f"abs({lost_median} - {won_median}) AS median_gap"
    )


def feature_quartiles_approx(features: DataFrame) -> DataFrame:
    """Compute approximate box plot statistics of all model inputs in one pass, shuffling only the quantile sketches."""
    quartiles = f"percentile_approx(value, array({', '.join(map(literal, QUARTILES.values()))}), {SKETCH_ACCURACY})"
    box_stats = summarise(
        _unpivot_by_outcome(features, MODEL_INPUTS),
        "feature",
        "outcome",
        value_count="count(value)",
        min_value="min(value)",
        **{name: f"{quartiles}[{i}]" for i, name in enumerate(QUARTILES)},
        max_value="max(value)",
    )
    return _fill_missing_outcomes(box_stats, MODEL_INPUTS)


def feature_missing_values(features: DataFrame) -> DataFrame:
    """Return the model input, label and identifier columns that contain nulls, ranked by descending null count."""
    columns = (
        *MODEL_INPUTS,
        "target_is_won",
        "opportunity_id",
        "ml_split",
        "fiscal_year",
    )
    map_args = ", ".join(
        f"'{column}', count(*) - count({column})" for column in columns
    )
    return (
        summarise(features, deals="count(*)", nulls=f"map({map_args})")
        .selectExpr("deals", "explode(nulls) AS (column_name, null_count)")
        .filter("null_count > 0")
        .selectExpr(
            "column_name",
            "null_count",
            "round(100 * null_count / deals, 2) AS null_pct",
            "row_number() OVER (ORDER BY null_count DESC, column_name) AS position",
        )
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the model inputs on closed deals. ``features`` is scanned twice."""
    return pairwise_correlations(
        features.filter("target_is_won IS NOT NULL"), MODEL_INPUTS
    ).selectExpr(
        "*",
        f"coalesce(abs(correlation) > {literal(HIGH_CORRELATION_THRESHOLD)}, false) AS is_redundant",
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """Measure the drift of each model input between the training deals and the open deals being scored.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, computed on values rounded to nine decimals. Deals are
    counted per distinct value and the cumulative counts are range-partitioned, so no task sorts a whole column.
    """
    splits = ("train", "score")
    values = features.filter(is_in("ml_split", splits)).selectExpr(
        "ml_split", _unpivot_expr(MODEL_INPUTS)
    )
    aggregates = {
        "values": "count(value)",
        "nulls": "count_if(value IS NULL)",
        "sum": "sum(value)",
    }
    split_aggregates = {
        f"{split}_{name}": f"{aggregate} FILTER (WHERE ml_split = {literal(split)})"
        for split, (name, aggregate) in product(splits, aggregates.items())
    }
    counts = summarise(
        values, "feature", "round(value, 9) AS point", **split_aggregates
    )
    cumulative_counts = running_totals(
        counts,
        ["point"],
        ["feature"],
        train_seen="train_values",
        score_seen="score_values",
    )
    count_cols = [f"{split}_{name}" for name in ("values", "nulls") for split in splits]
    drift = summarise(
        cumulative_counts,
        "feature",
        **{name: f"sum({name})" for name in count_cols},
        **{
            f"{split}_mean": f"try_divide(sum({split}_sum), sum({split}_values))"
            for split in splits
        },
        ks_distance="max(abs(try_divide(train_seen, train_seen_total) - try_divide(score_seen, score_seen_total)))",
    )
    inputs = create_literal_df(features.sparkSession, ["feature"], zip(MODEL_INPUTS))
    return inputs.join(drift, "feature", "left").fillna(0, count_cols)


def _unpivot_expr(columns: Sequence[str]) -> str:
    stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
    return f"stack({len(columns)}, {stack_args}) AS (feature, value)"


def _unpivot_by_outcome(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    closed_deals = features.filter("target_is_won IN (0, 1)")
    return closed_deals.selectExpr(
        _unpivot_expr(columns), f"{label_decode('target_is_won', OUTCOMES)} AS outcome"
    )


def _fill_missing_outcomes(box_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    expected_keys = create_literal_df(
        box_stats.sparkSession, ["feature", "outcome"], product(columns, OUTCOMES)
    )
    return expected_keys.join(box_stats, ["feature", "outcome"], "left").fillna(
        0, "value_count"
    )
