"""Queries that run a streaming job over the currently available files and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.plans.models import Models, Source
from dealscope.sources.store import Store
from dealscope.streaming import records, scores


def stream_scored_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the prediction log and return every deal with its latest prediction."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    scores.start_latest_predictions(
        models.arriving("ml_predictions"), store
    ).awaitTermination()
    return scores.scored_deals(models.stg_opportunities, store)


def stream_opportunity_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert incoming raw rows and return the cleaned deal table."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    records.start_opportunity_merge(
        models.arriving("crm_opportunities"), store
    ).awaitTermination()
    return records.merged_opportunities(store, models.settings)


def stream_deal_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update each deal's engagement metrics from new and corrected activities."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    records.start_deal_engagement(
        models.arriving("crm_activities"), store, models.settings
    ).awaitTermination()
    return records.deal_engagement(store)


def stream_risk_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Emit one alert per open deal for each date on which it was scored LOW."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    scores.start_risk_alerts(
        models.arriving("ml_predictions"), models.stg_opportunities, store
    ).awaitTermination()
    return scores.risk_alerts(store)


def stream_model_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Join classifier and LLM predictions by deal and date, and flag large differences."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    log_streams = models.arriving("ml_predictions"), models.arriving("llm_responses")
    scores.start_model_disagreements(*log_streams, store).awaitTermination()
    return scores.model_disagreements(store)
