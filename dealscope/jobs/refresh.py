"""Run the end-to-end pipeline from the raw tables to the scored deal table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.jobs import scoring, training, warehouse
from dealscope.learning.boosting import BoostingParameters
from dealscope.learning.registry import Registry
from dealscope.plans.models import Models
from dealscope.settings import Settings
from dealscope.sources.files import Location, digest
from dealscope.sources.store import Store

SCORED_TABLE = "fact_opportunities_scored"


def run_id_for(source: Location, settings: Settings) -> str:
    """Derive a deterministic run id from the input files and settings."""
    return f"{settings.as_of}-{digest(source.fingerprint(), settings)}"


def full_refresh(
    models: Models,
    store: Store,
    run_id: str,
    parameters: BoostingParameters = BoostingParameters(),
) -> DataFrame:
    """Build, train, tune, score and publish; return each deal with its split and prediction.

    Any error aborts the run. Rerunning with the same ``run_id`` resumes it and skips committed writes,
    so the run still produces one model version and one log row per scored deal.
    """
    warehouse.build(scoring.with_stored_log(models, store), store, run_id=run_id)
    models = warehouse.with_stored_tables(models, store, rebuilt=[SCORED_TABLE])
    features = models.deal_features

    if version := training.train_win_model(features, store, parameters, run_id):
        if not Registry(store).is_tuned(version):
            training.tune_decision_threshold(features, store, run_id)
        scoring.score_open_deals(features, store, models.settings, run_id)
        scoring.publish_predictions(
            scoring.staged_batches(store).find(run_id).folder, models, store, run_id
        )

    splits = features.select("opportunity_id", "ml_split")
    return (
        store.table("gold", SCORED_TABLE)
        .read()
        .join(splits, "opportunity_id")
        .selectExpr(
            "opportunity_id",
            "amount",
            "is_open",
            "is_won",
            "ml_split",
            "model_version",
            "prediction_date",
            "win_probability",
            "probability_band",
        )
    )
