"""Resolve a deployment's input tables from a source folder or its store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.jobs.second_opinion import verdict_log
from dealscope.operators.frames import create_empty_df
from dealscope.plans.models import Models
from dealscope.plans.predictions import parsed_replies
from dealscope.settings import DEFAULT_SETTINGS, Settings
from dealscope.sources.files import Location
from dealscope.sources.inputs import conform_to_schema, read_table, table_path
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.store import NotPublished, Store

# Input tables that the jobs also append to.
LOG_TABLES = ("ml_predictions", "llm_responses")


def open_models(
    store: Store, source: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> Models:
    """Create the model graph for a deployment.

    Tables are read from ``source``, falling back to the store's bronze layer. For the two log tables, the store's
    log takes precedence, and a log that does not exist anywhere yet is read as an empty DataFrame.
    """

    def resolve_table(table: str) -> DataFrame:
        if table in LOG_TABLES and store.log("ml", table).exists():
            return store.log("ml", table).read()
        if (input_df := _read_input_table(store, source, table)) is not None:
            return input_df
        if table in LOG_TABLES:
            return create_empty_df(store.spark, SCHEMAS[table])
        raise NotPublished(
            f"{table} is neither in the source folder nor in the bronze layer"
        )

    return Models(store.spark, resolve_table, settings, source)


def import_history(store: Store, source: str | None = None) -> None:
    """Backfill the store's logs from the input logs, once only, so new rows are appended to that history.

    Historical replies are also parsed to backfill the LLM prediction log.
    """
    for table in LOG_TABLES:
        if (history := _read_input_table(store, source, table)) is not None:
            store.log("ml", table).append(history, "history")
    if (replies := _read_input_table(store, source, "llm_responses")) is not None:
        import_llm_predictions(replies, store)


def import_llm_predictions(replies: DataFrame, store: Store) -> None:
    """Backfill the LLM prediction log from historical replies, once only."""
    verdict_log(store).append(parsed_replies(replies).drop("is_latest"), "history")


def _read_input_table(store: Store, source: str | None, table: str) -> DataFrame | None:
    if source and Location(store.spark, table_path(source, table)).exists():
        return read_table(store.spark, source, table)
    bronze = store.table("bronze", table)
    return conform_to_schema(bronze.read(), table) if bronze.exists() else None
