"""Tests for batch job outputs and checkpoint cleanup."""

from __future__ import annotations
from pathlib import Path

import pytest

from dealscope import Models
from dealscope.jobs import inputs, profile, refresh, warehouse
from dealscope.queries.statements import statement
from dealscope.sources.schemas import column_types
from dealscope.sources.store import COMMIT_MARKER
from tests.support import assert_results_equal, index_rows_by_key, run_duckdb_sql

HEADER = ",".join(column_types("ml_predictions")).upper()
STAGED_ROW = 'D,2024-12-31,v1,0.75,True,HIGH,"a, b",,2024-12-31 06:00:00'


class SimulatedInterruption(Exception):
    pass


def count_commits_by_dataset(store) -> dict[str, int]:
    root = Path(store.root.uri)
    datasets = [
        str(marker.parent.parent.relative_to(root))
        for marker in root.rglob(COMMIT_MARKER)
    ]
    return {dataset: datasets.count(dataset) for dataset in datasets}


def test_builds_and_checks_only_selected_models(spark, small, store):
    models = Models.open(spark, small)
    summary = index_rows_by_key(
        warehouse.build(models, store, ["stg_users", "dim_product"]), "model"
    )
    assert {
        name: (row["kind"], row["check_count"]) for name, row in summary.items()
    } == {
        "stg_users": ("view", 3),
        "dim_product": ("table", 5),
    }
    assert {
        dataset
        for dataset in count_commits_by_dataset(store)
        if not dataset.startswith("audit")
    } == {"gold/dim_product"}
    assert spark.table("silver_stg_users").columns == [
        *models.stg_users.columns,
        "_loaded_at",
    ]
    assert (
        spark.table("gold_dim_product").count() == summary["dim_product"]["row_count"]
    )
    with pytest.raises(ValueError, match="platinum"):
        warehouse.build(models, store, ["platinum"])


def test_profile_reports_match_reference_sql(medium_models, medium, store):
    profile.profile_features(medium_models, store)
    assert len(count_commits_by_dataset(store)) == 5
    for dataset in count_commits_by_dataset(store):
        layer, report = dataset.split("/")
        assert_results_equal(
            store.table(layer, report).read(), run_duckdb_sql(statement(report), medium)
        )


def test_build_cleans_up_checkpoints_and_views_remain_readable(spark, small, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    warehouse.build(
        Models.open(spark, small), store, ["stg_opportunities", "agent_performance"]
    )
    assert set(checkpoint_dir.glob("*/*")) == existing_checkpoints
    assert spark.table("silver_agent_performance").count() > 0
