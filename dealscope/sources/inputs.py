"""Batch and streaming readers that load the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.schemas import SCHEMAS, column_types


def table_path(folder: str, table: str) -> str:
    """Return the path of ``table`` under ``folder``, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast inferred types to the table's declared schema. Integer columns are rounded; invalid values become null."""

    def build_cast_expr(name: str, dtype: str) -> str:
        value = (
            f"try_cast({name} AS DECIMAL(19, 0))"
            if dtype in ("int", "bigint")
            else name
        )
        return f"try_cast({value} AS {dtype}) AS {name}"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in column_types(table).items())
    )
