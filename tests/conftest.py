from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from dealscope import Models, Store, build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a SparkSession outside the repository so that, as on a cluster, workers cannot import the package."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the provided dataset with a few hundred deals."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to the provided dataset with a few thousand deals."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with many nulls, ties, duplicates and boundary values, and return its path."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_models(spark: SparkSession, medium: str) -> Models:
    """Return the models for the ``medium`` dataset, with the feature table materialized once for all tests."""
    models = Models.open(spark, medium)
    models.stored("deal_features")
    return models


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def models_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Models]:
    """Return a factory that builds the models from inline test rows."""
    return lambda **tables: Models.open(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fetched(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the pickled size in bytes of every result that a test collects to the driver."""
    sizes, dataframe_cls = [], type(spark.range(0))

    def track_result_size(collect_method: Callable) -> Callable:
        def wrapper(source):
            result = collect_method(source)
            sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for cls, method_name in (
        (RDD, "collect"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
        (dataframe_cls, "toPandas"),
    ):
        monkeypatch.setattr(
            cls, method_name, track_result_size(getattr(cls, method_name))
        )
    return sizes


@pytest.fixture
def scattered(configure: Callable[[dict], None]) -> None:
    """Simulate large tables by spreading small inputs across many tasks and Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
