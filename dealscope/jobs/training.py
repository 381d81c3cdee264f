"""Train, tune and explain the win classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from dealscope.functions.sql import label_encode, is_in
from dealscope.learning import boosting, evaluation, explanation
from dealscope.learning.boosting import BoostingParameters
from dealscope.learning.ensemble import Ensemble
from dealscope.learning.registry import LEAK_FREE_MODEL, ModelVersion, Registry
from dealscope.plans.features import MODEL_INPUTS
from dealscope.plans.models import Models
from dealscope.plans.point_in_time import ENTRY_FEATURES, negotiation_entry_features
from dealscope.session import map_concurrently
from dealscope.sources.scratch import materialize
from dealscope.sources.store import Store
from dealscope.vocabulary import DIVISIONS

logger = logging.getLogger(__name__)

LEAK_FREE_INPUTS = (*ENTRY_FEATURES, "amount", "discount_pct", "is_renewal", "division")


def filter_labelled(features: DataFrame, *splits: str) -> DataFrame:
    """Return the labelled (won or lost) deals in the given splits."""
    return features.filter(f"{is_in('ml_split', splits)} AND target_is_won IN (0, 1)")


def train_win_model(
    features: DataFrame,
    store: Store,
    parameters: BoostingParameters = BoostingParameters(),
    run_id: str | None = None,
) -> ModelVersion | None:
    """Train on earlier fiscal years, use later ones for early stopping and testing, and register a new version.

    Returns None without registering a model unless the training split contains both won and lost deals.
    """
    return _train(Registry(store), features, MODEL_INPUTS, "test", parameters, run_id)


def leak_free_features(models: Models) -> DataFrame:
    """Build point-in-time features as of Negotiation entry, in the same layout as the feature table.

    The last training year becomes the ``stop`` validation split, so test deals do not influence early stopping.
    """
    deals = models.stg_opportunities
    year = models.settings.last_training_year
    deal_terms = deals.selectExpr(
        "opportunity_id",
        "amount",
        "discount_pct",
        "is_renewal",
        f"{label_encode('division', DIVISIONS)} AS division",
    )
    entry_features = negotiation_entry_features(
        deals, models.stg_stage_history, models.stg_activities
    )
    split = f"CASE WHEN fiscal_year < {year} THEN 'train' WHEN fiscal_year = {year} THEN 'stop' ELSE 'test' END"
    features = entry_features.filter("fiscal_year IS NOT NULL").join(
        deal_terms, "opportunity_id"
    )
    return materialize(
        features.selectExpr("*", "is_won AS target_is_won", f"{split} AS ml_split"),
        "entry-features",
    )


def train_leak_free_model(
    features: DataFrame,
    store: Store,
    parameters: BoostingParameters = BoostingParameters(),
    run_id: str | None = None,
) -> ModelVersion | None:
    """Train a separately versioned model on :func:`leak_free_features`; see :func:`train_win_model`."""
    return _train(
        Registry(store, LEAK_FREE_MODEL),
        features,
        LEAK_FREE_INPUTS,
        "stop",
        parameters,
        run_id,
    )


def score_test_deals(features: DataFrame, model: Ensemble) -> DataFrame:
    """Return ``opportunity_id``, ``is_won`` and the model's ``score`` for each labelled test deal."""
    scored = filter_labelled(features, "test").withColumn(
        "score", model.probability_column()
    )
    return scored.selectExpr("opportunity_id", "target_is_won AS is_won", "score")


def tune_decision_threshold(
    features: DataFrame, store: Store, run_id: str | None = None
) -> DataFrame:
    """Save the latest model's ROC/PR curves and the threshold that minimizes business cost; return the full sweep."""
    registry = Registry(store)
    version = registry.newest()
    scores = materialize(score_test_deals(features, version.ensemble), "scores")
    store.table("ml", "test_curves").replace(evaluation.roc_pr_curves(scores), run_id)
    sweep = evaluation.threshold_sweep(scores).selectExpr(
        "threshold_pct",
        "tp + fn AS test_won",
        "fp + tn AS test_lost",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "cost",
        "is_best_cost AS is_chosen",
        "is_best_f1",
    )
    sweep = store.table("ml", "threshold_sweep").replace(sweep, run_id)
    min_cost_threshold, best_f1_threshold = sweep.selectExpr(
        "max_by(threshold_pct, is_chosen) / 100",
        "max_by(threshold_pct, is_best_f1) / 100",
    ).first()
    registry.store_thresholds(version, min_cost_threshold, best_f1_threshold, run_id)
    logger.info(
        "%s predicts a win from %.2f; F1 would be best at %.2f",
        version.name,
        min_cost_threshold,
        best_f1_threshold,
    )
    return sweep


def explain_win_model(features: DataFrame, store: Store) -> DataFrame:
    """Save the latest model's feature contributions and waterfalls for the test deals; return feature importance."""
    model = Registry(store).newest().ensemble
    test_df = features.filter("ml_split = 'test'")
    outputs = {
        "test_contributions": explanation.deal_contributions(test_df, model),
        "example_deal_waterfalls": explanation.example_waterfalls(test_df, model),
    }
    contributions, _ = map_concurrently(
        store.spark,
        lambda name: store.table("ml", name).replace(outputs[name]),
        outputs,
    )
    return store.table("ml", "feature_importance").replace(
        explanation.feature_importance(contributions)
    )


def _train(
    registry: Registry,
    features: DataFrame,
    configured_columns: Sequence[str],
    validation_split: str,
    parameters: BoostingParameters,
    run_id: str | None,
) -> ModelVersion | None:
    if existing_version := registry.trained_in(run_id):
        return existing_version
    feature_columns = [name for name in configured_columns if name in features.columns]
    if missing_columns := [
        name for name in configured_columns if name not in feature_columns
    ]:
        logger.warning(
            "training without these inputs, which the feature table lacks: %s",
            ", ".join(missing_columns),
        )

    labelled_df = filter_labelled(features, "train", validation_split).selectExpr(
        "opportunity_id AS id",
        *feature_columns,
        "target_is_won AS label",
        "ml_split != 'train' AS is_held_out",
    )
    fit_result = boosting.fit(labelled_df, feature_columns, parameters)
    if fit_result is None:
        logger.warning(
            "no model was trained: the training split needs both won and lost deals"
        )
        return None

    run_metadata = {
        "parameters": {
            **asdict(parameters),
            "decision_threshold": evaluation.DEFAULT_THRESHOLD,
        },
        "input_count": len(feature_columns),
        "missing_inputs": missing_columns,
        "tree_count": len(fit_result.ensemble.trees),
        "train_rows": fit_result.train_rows,
        "held_out_rows": fit_result.held_out_rows,
        "positive_weight": fit_result.positive_weight,
        "best_log_loss": fit_result.best_log_loss,
        **_test_metrics(score_test_deals(features, fit_result.ensemble)),
    }
    version = registry.register(fit_result.ensemble, run_metadata, run_id)
    logger.info("registered %s: %s", version.name, run_metadata)
    return version


def _test_metrics(scores: DataFrame) -> dict:
    """Compute ROC AUC, plus the confusion matrix and its metrics at the default threshold."""
    scores = materialize(scores, "scores")
    matrix = evaluation.confusion_matrix(scores).first()
    test_rows = matrix.tp + matrix.fp + matrix.fn + matrix.tn
    return {
        "test_rows": test_rows,
        "roc_auc": evaluation.auc_summary(scores).first().roc_auc,
        **matrix.asDict(),
    }
