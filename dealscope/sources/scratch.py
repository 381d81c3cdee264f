"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A SparkContext local property, so that a job's helper threads inherit it.
WORKING_SPACE = "dealscope.workingSpace"
# Unlike Snappy, this codec also compresses non-repetitive text, such as hexadecimal keys.
COMPRESSION = "zstd"

_folders: dict[tuple[str, str | None], str] = {}
_folders_lock = threading.Lock()


def application_folder(spark: SparkSession) -> Location:
    """Return this application's subdirectory of the checkpoint directory. It is deleted when the application exits."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    cache_key = (spark.sparkContext.applicationId, configured_dir)
    with _folders_lock:
        if cache_key not in _folders:
            base_dir = (
                configured_dir
                or spark.sparkContext.getCheckpointDir()
                or _local_temp_uri(spark)
            )
            _folders[cache_key] = (
                Location(spark, base_dir).disposable_subfolder("dealscope").uri
            )
    return Location(spark, _folders[cache_key])


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch path, scoped to the current ``working_space`` or, outside one, to the application."""
    workspace = spark.sparkContext.getLocalProperty(WORKING_SPACE) or ""
    return application_folder(spark) / f"{workspace}{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data written inside the block. Results must be persisted elsewhere by then."""
    sc = spark.sparkContext
    workspace = f"work-{uuid.uuid4().hex[:12]}"
    previous_workspace = sc.getLocalProperty(WORKING_SPACE)
    sc.setLocalProperty(WORKING_SPACE, f"{workspace}/")
    try:
        yield
    finally:
        sc.setLocalProperty(WORKING_SPACE, previous_workspace)
        (application_folder(spark) / workspace).remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and return a DataFrame over the written files.

    This truncates the lineage like a checkpoint, and also gives downstream plans column pruning and accurate
    size statistics.
    """
    return write_and_read_back(df, new_folder(df.sparkSession, prefix))


def write_and_read_back(df: DataFrame, output_dir: Location) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.parquet(output_dir.uri, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.uri)


def _local_temp_uri(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
