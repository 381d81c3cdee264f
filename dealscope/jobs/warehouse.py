"""Build, publish and validate the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from dealscope.functions.sql import literal
from dealscope.operators.checks import Check, run_checks
from dealscope.operators.frames import union_by_name, summarise
from dealscope.plans import summaries
from dealscope.plans.models import Models
from dealscope.plans.quality import ALL_CHECKS
from dealscope.session import map_concurrently
from dealscope.sources.files import digest
from dealscope.sources.scratch import materialize, working_space
from dealscope.sources.store import Store, read_commits

logger = logging.getLogger(__name__)

LOADED_AT_COLUMN = "_loaded_at"

# Each layer's models, grouped into stages with the largest model first. A model depends only on earlier stages,
# so the models within a stage are built concurrently.
BUILD_STAGES = {
    "silver": (
        (
            "stg_activities",
            "stg_line_items",
            "stg_stage_history",
            "stg_opportunities",
            "stg_contracts",
            "stg_contacts",
            "stg_accounts",
            "stg_users",
            "stg_products",
        ),
        (
            "agent_performance",
            "client_deal_history",
            "deal_activity_summary",
            "deal_line_item_summary",
        ),
    ),
    "gold": (
        (
            "fact_opportunities",
            "fact_line_items",
            "fact_stage_history",
            "dim_account",
            "dim_user",
            "dim_product",
            "dim_date",
        ),
        ("fact_opportunities_scored",),
    ),
    "ml": (("deal_features",),),
}
LAYER_BY_MODEL = {
    model: layer
    for layer, stages in BUILD_STAGES.items()
    for stage in stages
    for model in stage
}

# Partition by split, since training and scoring each read only their own splits.
PARTITION_COLUMNS = {"deal_features": ("ml_split",)}


def publish(
    models: Models, store: Store, name: str, run_id: str | None = None
) -> DataFrame:
    """Publish one model and return its published rows.

    Silver models are views; the others overwrite their table. Both are registered as the temp view ``<layer>_<model>``.
    """
    layer, df = LAYER_BY_MODEL[name], models.get(name)
    if layer != "gold":
        df = df.selectExpr("*", f"current_timestamp() AS {LOADED_AT_COLUMN}")
    if layer != "silver":
        df = store.table(layer, name).replace(
            df, run_id, PARTITION_COLUMNS.get(name, ())
        )
    df.createOrReplaceTempView(f"{layer}_{name}")
    logger.info("published %s.%s", layer, name)
    return df.drop(LOADED_AT_COLUMN)


def with_stored_tables(
    models: Models, store: Store, rebuilt: Iterable[str] = ()
) -> Models:
    """Return a model graph that reads stored tables instead of recomputing them, except for those in ``rebuilt``."""
    tables = {
        name: store.table(LAYER_BY_MODEL[name], name)
        for name in LAYER_BY_MODEL.keys() - set(rebuilt)
    }
    return models.using(
        **{
            name: table.read().drop(LOADED_AT_COLUMN)
            for name, table in tables.items()
            if table.exists()
        }
    )


def attach(
    models: Models, store: Store, names: Iterable[str] = tuple(LAYER_BY_MODEL)
) -> None:
    """Register the models of a previously built warehouse as temp views in this session."""
    for name in names:
        layer = LAYER_BY_MODEL[name]
        if layer == "silver":
            publish(models, store, name)
        elif store.table(layer, name).exists():
            store.table(layer, name).read().createOrReplaceTempView(f"{layer}_{name}")


def build(
    models: Models, store: Store, select: Iterable[str] = (), run_id: str | None = None
) -> DataFrame:
    """Publish the selected layers or models (all by default), running data quality checks after each layer.

    Check results are appended to ``audit/check_results``; failures are logged but do not fail the build.
    Returns one row per model built.
    """
    selected = _resolve_selection(select)
    summary_table = store.table("audit", "build_summary")
    label = run_id and f"{run_id}-{digest(*sorted(selected))}"
    if not summary_table.find(label):
        with working_space(store.spark):
            summary_table.replace(_build_models(models, store, selected, run_id), label)
    attach(models, store, selected)
    return read_commits([summary_table.find(label) or summary_table.newest()])


def refresh_account_activity(models: Models, store: Store) -> DataFrame:
    """Write and return the cleaned accounts, with the last activity date derived from their deals."""
    accounts = summaries.accounts_with_last_activity(
        models.stg_accounts, models.stg_opportunities, models.stg_activities
    )
    return store.table("silver", "accounts_with_last_activity").replace(accounts)


def _build_models(
    models: Models, store: Store, selected: set[str], run_id: str | None
) -> DataFrame:
    models = with_stored_tables(models, store, rebuilt=selected).sieving()
    published, results = {}, []

    def build_model(name: str) -> DataFrame:
        df = publish(models.using(**published), store, name, run_id)
        # Materialize each view so that its downstream tables and checks all read the same snapshot.
        return materialize(df, name) if LAYER_BY_MODEL[name] == "silver" else df

    for layer, stages in BUILD_STAGES.items():
        for stage in stages:
            names = [name for name in stage if name in selected]
            published.update(
                zip(names, map_concurrently(store.spark, build_model, names))
            )
        if checks := [
            check
            for check in ALL_CHECKS
            if check.model in selected and LAYER_BY_MODEL[check.model] == layer
        ]:
            results.append(
                _run_checks(checks, models.using(**published), store, run_id)
            )
    return _summarise_build(published, union_by_name(results))


def _resolve_selection(select: Iterable[str]) -> set[str]:
    requested = set(select) or set(BUILD_STAGES)
    if unknown := requested - BUILD_STAGES.keys() - LAYER_BY_MODEL.keys():
        raise ValueError(f"no such layer or model: {', '.join(sorted(unknown))}")
    return {name for name, layer in LAYER_BY_MODEL.items() if requested & {name, layer}}


def _run_checks(
    checks: Sequence[Check], models: Models, store: Store, run_id: str | None
) -> DataFrame:
    results = run_checks(checks, models.get).selectExpr(
        "*", f"string({literal(run_id)}) AS run_id", "current_timestamp() AS checked_at"
    )
    results = store.log("audit", "check_results").append(
        results, run_id and f"{run_id}-{digest(*checks)}"
    )
    for failure in results.filter("NOT passed").collect():
        logger.warning(
            "%s.%s breaks %s %d times",
            failure.model,
            failure.column_name,
            failure.rule,
            failure.violations,
        )
    return results


def _summarise_build(
    published: Mapping[str, DataFrame], results: DataFrame
) -> DataFrame:
    row_counts = union_by_name(
        df.selectExpr(
            f"'{name}' AS model",
            f"'{LAYER_BY_MODEL[name]}' AS layer",
            f"'{'view' if LAYER_BY_MODEL[name] == 'silver' else 'table'}' AS kind",
            "count(*) AS row_count",
        )
        for name, df in published.items()
    )
    check_counts = summarise(
        results, "model", check_count="count(*)", failed_checks="count_if(NOT passed)"
    )
    return row_counts.join(check_counts, "model", "left").fillna(0)
