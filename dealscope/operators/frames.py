"""DataFrame helpers shared by all models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from dealscope.functions.sql import Value, literal


def aliased_columns(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name="expression"``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def summarise(df: DataFrame, /, *by: str, **aggregates: str) -> DataFrame:
    """Group by the expressions ``by`` and compute each ``name="aggregate"``."""
    return df.groupBy(*map(expr, by)).agg(*aliased_columns(**aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small constant DataFrame, e.g. of report steps. It is inlined in the plan and needs no Python worker."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )
