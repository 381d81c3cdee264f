"""Intermediate tables of the corpus jobs, and the key that ties their decisions back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_json, xxhash64

from dealscope.operators.ordering import first_per_key
from dealscope.sources.scratch import new_folder, working_space

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"
# Ids may repeat or be null, so the key includes a hash of the text. Structs are equal even if a field is null.
DOC_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT_BYTES}))"
TEXT_COLUMNS = (f"{DOC_ID} AS doc_id", f"{DOC_KEY} AS doc_key", f"{TEXT_BYTES} AS text")


def select_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``doc_key`` and ``text`` as UTF-8 bytes, with null as empty."""
    return docs.selectExpr(*TEXT_COLUMNS)


def rows_with_texts(docs: DataFrame) -> DataFrame:
    """What :func:`texts_of` gives, and the whole ``row``, which is read only if a later step asks for it."""
    return docs.selectExpr(*TEXT_COLUMNS, "struct(*) AS row")


def with_text(rows: DataFrame, text: str) -> DataFrame:
    """The documents in the column ``row``, with the expression ``text`` as their text."""
    return rows.select(col("row").withField("text", expr(text)).alias("row")).select(
        "row.*"
    )


def exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_key`` is not in ``dropped``. Of rows that repeat an id and a text, one stays."""
    keyed = docs.selectExpr("struct(*) AS row", f"{DOC_KEY} AS doc_key")
    ordered = keyed.withColumn("tie", xxhash64(to_json(col("row").dropFields("text"))))
    return (
        first_per_key(ordered, ["doc_key"], ["tie"])
        .join(dropped, "doc_key", "left_anti")
        .select("row.*")
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each write in the block when it ends, not at some later collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new, tightly compressed Parquet table and open it."""
    with shuffles_released(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute ``frame`` once, into the shared checkpoint folder, where it survives the loss of any executor."""
    return write_table(frame, new_folder(frame.sparkSession, purpose).uri)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``step`` return its result as a staged table, and free whatever else it staged on the way."""

    @wraps(step)
    def run(frame: DataFrame, *arguments: object, **options: object) -> DataFrame:
        result = new_folder(frame.sparkSession, step.__name__.strip("_"))
        with working_space(frame.sparkSession):
            return write_table(step(frame, *arguments, **options), result.uri)

    return run
