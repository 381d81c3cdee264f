"""Tests that store writes are atomic, idempotent and preserve previous versions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from dealscope import Store
from dealscope.session import map_concurrently
from dealscope.sources import scratch
from dealscope.sources.store import NotPublished


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("gold", "numbers")
    with pytest.raises(NotPublished):
        table.read()
    original_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('stopped'), id) AS id"
            )
        )
    assert ids(table.read()) == [0, 1, 2]

    table.replace(table.read().filter("id > 0"))
    assert (ids(table.read()), ids(original_df)) == ([1, 2], [0, 1, 2])


def test_labelled_append_is_idempotent(spark, store):
    log = store.log("ml", "numbers")
    for label, start in (
        ("monday", 0),
        ("tuesday", 1),
        ("monday", 50),
        (None, 2),
        (None, 2),
    ):
        log.append(spark.range(start, start + 1), label)
    assert ids(log.read()) == [0, 1, 2, 2]
    with pytest.raises(ValueError, match="label"):
        log.append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("size", [0, 4])
def test_partitioned_tables_preserve_schema_and_nulls(spark, store, size):
    input_df = spark.range(size).selectExpr("IF(id > 1, 'train', NULL) AS split", "id")
    store.table("ml", "split").replace(input_df, partition_by=["split"])
    stored_df = store.table("ml", "split").read()
    assert (stored_df.dtypes, set(stored_df.collect())) == (
        input_df.dtypes,
        set(input_df.collect()),
    )


def test_versions_are_ordered_numerically(store):
    document = store.document("models", "counter")
    for version in range(1, 12):
        document.replace({"version": version})
    assert (document.read(), document.newest().sequence) == ({"version": 11}, 11)


def test_store_supports_paths_with_spaces(spark, tmp_path):
    table = Store(spark, str(tmp_path / "sales data")).table("gold", "numbers")
    table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_working_space_deletes_only_its_own_scratch_files(spark):
    def write_scratch_file(_=None):
        return Path(
            scratch.materialize(spark.range(0, 3, 1, 1), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    existing_file = write_scratch_file()
    with scratch.working_space(spark):
        with scratch.working_space(spark):
            inner_file = write_scratch_file()
        outer_files = map_concurrently(spark, write_scratch_file, range(2))
        assert [file.exists() for file in (inner_file, *outer_files)] == [
            False,
            True,
            True,
        ]
    assert [
        file.exists() for file in (existing_file, *outer_files, write_scratch_file())
    ] == [True, False, False, True]


def test_date_filter_prunes_log_partitions(spark, store):
    log = store.log("ml", "numbers")
    for start in (0, 2):
        log.append(
            spark.range(start, start + 2).selectExpr(
                "DATE '2025-01-01' + int(id % 2) AS prediction_date", "id"
            )
        )
    assert log.read().columns == ["prediction_date", "id"]
    # Corrupt the other date's files so the read fails unless that partition is pruned.
    for file in (
        pruned_files := list(
            Path(log.folder.uri).glob("*/prediction_date=2025-01-01/*.parquet")
        )
    ):
        file.write_bytes(b"damaged")
    assert pruned_files and ids(
        log.read().filter("prediction_date = DATE '2025-01-02'")
    ) == [1, 3]


def test_log_reads_mixed_partitioned_and_unpartitioned_batches(spark, store):
    input_df = spark.range(2).selectExpr("id", "DATE '2025-01-01' AS prediction_date")
    store.table("ml", "numbers").replace(input_df)
    store.log("ml", "numbers").append(input_df)
    assert ids(
        store.log("ml", "numbers").read().filter("prediction_date IS NOT NULL")
    ) == [0, 0, 1, 1]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.application_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
