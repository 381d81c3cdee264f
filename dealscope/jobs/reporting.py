"""Publish reporting tables for SQL users and BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.jobs import scoring, second_opinion, warehouse
from dealscope.plans.models import Models
from dealscope.session import map_concurrently
from dealscope.sources.scratch import materialize, working_space
from dealscope.sources.store import Store

STAR_TABLES = (
    "fact_opportunities_scored",
    "fact_stage_history",
    "dim_account",
    "dim_user",
    "dim_date",
)


def refresh(
    models: Models, store: Store, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild the star schema from the inputs and expose all seven reporting tables via :func:`register_views`.

    No training or scoring is run, and the two prediction logs are only read. The model comparison table is reused
    as last written, and computed only if it does not exist.
    """
    with working_space(store.spark):
        current_models = models.sieving()
        current_models.stored("stg_opportunities")
        map_concurrently(
            store.spark,
            lambda name: warehouse.publish(current_models, store, name, run_id),
            STAR_TABLES,
        )
    if not scoring.comparison_table(store).exists():
        scoring.comparison_table(store).replace(models.model_comparison)
    return register_views(store)


def register_views(store: Store) -> dict[str, DataFrame]:
    """Register each existing reporting table as a temp view of the same name and return the tables by name."""
    stored_tables = {name: store.table("gold", name) for name in STAR_TABLES}
    stored_tables["model_comparison"] = scoring.comparison_table(store)
    tables = {
        name: table.read() for name, table in stored_tables.items() if table.exists()
    }
    tables["llm_predictions"] = second_opinion.logged_verdicts(store)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
