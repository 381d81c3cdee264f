"""Evaluate predicted probabilities against actual outcomes.

``scores`` has one row per deal, with a ``score`` from 0 to 1 and an ``is_won`` label of 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.sql import literal
from dealscope.operators.frames import (
    create_literal_df,
    aliased_columns,
    union_by_name,
    summarise,
)
from dealscope.operators.ordering import running_totals
from dealscope.operators.quantiles import interpolated_quantile_sql
from dealscope.settings import Settings

DEFAULT_THRESHOLD = 0.38
THRESHOLD_PERCENTS = range(5, 96)

# Cost of a false negative (writing off a winning deal) relative to a false positive (pursuing a losing one).
FALSE_NEGATIVE_COST = 50

_CLASS_COUNTS = {"won": "count_if(is_won = 1)", "lost": "count_if(is_won = 0)"}


def logged_scores(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return the logged score of each closed deal in the test years, given deals with their latest prediction."""
    return deals.filter(
        f"is_won IN (0, 1) AND fiscal_year > {settings.last_training_year} AND win_probability IS NOT NULL"
    ).selectExpr("model_version", "win_probability AS score", "is_won")


def calibration(deals: DataFrame) -> DataFrame:
    """Compare the model's probabilities and the owners' manual estimates with observed win rates.

    ``deals`` must include the latest prediction. Both sources are evaluated on the same closed deals. Returns one row
    per source and probability bin of width 0.1, plus a total row per source with a null ``bin``.
    """
    closed_deals = deals.filter(
        "is_won IN (0, 1) AND win_probability IS NOT NULL AND probability_manual BETWEEN 0 AND 100"
    )
    unpivot_expr = "stack(2, 'model', win_probability, 'owner', probability_manual / 100) AS (source, probability)"
    bin_expr = " + ".join(
        f"int(probability >= {literal(i / 10)})" for i in range(1, 10)
    )
    binned = closed_deals.selectExpr("amount", "is_won", unpivot_expr).selectExpr(
        "*", f"{bin_expr} AS bin"
    )
    return binned.groupingSets([["source", "bin"], ["source"]], "source", "bin").agg(
        *aliased_columns(
            deals="count(*)",
            mean_probability="avg(probability)",
            won_share="avg(is_won)",
            brier_score="avg(pow(probability - is_won, 2))",
            weighted_value="sum(amount * probability)",
            won_value="sum(amount) FILTER (WHERE is_won = 1)",
        )
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute confusion counts, metrics and business cost at every threshold, flagging the best by F1 and by cost.

    Each deal is counted once, at the highest threshold it meets, so the cumulative sums run over only a few rows.
    """
    # score * 100 is subject to floating-point error, so round it and then compare against the threshold itself.
    nearest_pct = "int(rint(score * 100))"
    counts = summarise(
        scores,
        f"{nearest_pct} - int(score < {nearest_pct} / 100) AS threshold_pct",
        **_CLASS_COUNTS,
    )
    thresholds = create_literal_df(
        scores.sparkSession, counts.columns, ((pct, 0, 0) for pct in THRESHOLD_PERCENTS)
    )
    window_spec = "ORDER BY threshold_pct DESC"
    return (
        summarise(
            union_by_name([counts, thresholds]),
            "threshold_pct",
            won="sum(won)",
            lost="sum(lost)",
        )
        .selectExpr(
            "threshold_pct",
            f"sum(won) OVER ({window_spec}) AS tp",
            f"sum(lost) OVER ({window_spec}) AS fp",
            f"sum(won) OVER () - sum(won) OVER ({window_spec}) AS fn",
            f"sum(lost) OVER () - sum(lost) OVER ({window_spec}) AS tn",
        )
        .filter(
            f"threshold_pct BETWEEN {THRESHOLD_PERCENTS[0]} AND {THRESHOLD_PERCENTS[-1]}"
        )
        .selectExpr(
            "*",
            *_metric_exprs("tp", "tp + fp", "tp + fn"),
            f"{FALSE_NEGATIVE_COST} * fn + fp AS cost",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best_f1",
            "row_number() OVER (ORDER BY cost, threshold_pct) = 1 AS is_best_cost",
        )
    )


def confusion_matrix(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row of confusion counts and metrics, with won as the positive class."""
    predicted_won = f"score >= {literal(threshold)}"
    return summarise(
        scores,
        tp=f"count_if(is_won = 1 AND {predicted_won})",
        fp=f"count_if(is_won = 0 AND {predicted_won})",
        fn=f"count_if(is_won = 1 AND NOT {predicted_won})",
        tn=f"count_if(is_won = 0 AND NOT {predicted_won})",
    ).selectExpr("*", *_metric_exprs("tp", "tp + fp", "tp + fn"))


def classification_report(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 per class, with their macro and support-weighted averages."""
    class_counts = confusion_matrix(scores, threshold).selectExpr(
        "stack(2, 'Won', tp + fn, tp + fp, tp, 'Lost', tn + fp, tn + fn, tn) AS (class, support, predicted, correct)"
    )
    class_metrics = class_counts.selectExpr(
        "*",
        *_metric_exprs("correct", "predicted", "support"),
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (label, weight)",
    )
    return summarise(
        class_metrics,
        "label",
        **{column: f"sum({column})" for column in ("support", "predicted", "correct")},
        **{
            metric: _safe_divide(f"sum({metric} * weight)", "sum(weight)")
            for metric in ("precision", "recall", "f1")
        },
    )


def roc_pr_curves(scores: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    points = running_totals(
        summarise(scores, "score", **_CLASS_COUNTS), ["score DESC"], tp="won", fp="lost"
    )
    return points.selectExpr(
        "score",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS recall",
        "try_divide(fp, fp_total) AS false_positive_rate",
        "tp / (tp + fp) AS precision",
        "tp_total / (tp_total + fp_total) AS baseline",
    )


def auc_summary(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact ROC AUC and score summary statistics per group.

    Each won deal outranks the lost deals with a lower score, and ties count as half. Using cumulative counts avoids
    a pairwise join.
    """
    counts = summarise(scores, *group_cols, "score", **_CLASS_COUNTS)
    cumulative_counts = running_totals(
        counts, ["score"], group_cols, lost_so_far="lost", seen="won + lost"
    )
    return summarise(
        cumulative_counts,
        *group_cols,
        won_deals="sum(won)",
        lost_deals="sum(lost)",
        roc_auc="try_divide(sum(won * (lost_so_far - lost / 2)), double(sum(won)) * sum(lost))",
        min_score="min(score)",
        median_score=interpolated_quantile_sql(0.5, "score", "seen", "seen_total"),
        mean_score="sum(score * (won + lost)) / sum(won + lost)",
        max_score="max(score)",
    )


def auc_by_version(scores: DataFrame) -> DataFrame:
    """Compute :func:`auc_summary` for each ``model_version`` and across all versions."""
    stacked_scores = scores.selectExpr(
        "stack(2, false, model_version, true, NULL) AS (is_total, model_version)",
        "score",
        "is_won",
    )
    return auc_summary(stacked_scores, "is_total", "model_version")


def _metric_exprs(correct: str, predicted: str, actual: str) -> list[str]:
    return [
        f"{_safe_divide(correct, predicted)} AS precision",
        f"{_safe_divide(correct, actual)} AS recall",
        f"{_safe_divide(f'2 * {correct}', f'{predicted} + {actual}')} AS f1",
    ]


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
