"""Exact quantiles computed from value counts, without collecting a group's values into a single buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealscope.functions.sql import literal
from dealscope.operators.frames import summarise
from dealscope.operators.ordering import running_totals


def interpolated_quantile_sql(
    quantile: float, value: str, cumulative_count: str, total_count: str
) -> str:
    """Build a SQL aggregate that interpolates a quantile from a group's distinct values and cumulative counts."""
    position = f"({total_count} - 1) * {literal(quantile)}"
    lower = f"min({value}) FILTER (WHERE {cumulative_count} > floor({position}))"
    upper = f"min({value}) FILTER (WHERE {cumulative_count} > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def exact_quantiles(
    df: DataFrame, value: str, by: Sequence[str] = (), **quantiles: float
) -> DataFrame:
    """Return ``value_count``, ``min_value``, each ``name=quantile`` and ``max_value`` per group, ignoring nulls."""
    cumulative_df = running_totals(
        _value_counts(df, value, by), [value], by, _seen="_rows"
    )
    return summarise(
        cumulative_df,
        *by,
        value_count="sum(_rows)",
        min_value=f"min({value})",
        **{
            name: interpolated_quantile_sql(q, value, "_seen", "_seen_total")
            for name, q in quantiles.items()
        },
        max_value=f"max({value})",
    )


def low_cardinality_median(
    df: DataFrame, value: str, by: str, output_column: str
) -> DataFrame:
    """Compute the exact median per group of a low-cardinality column, such as days."""
    cumulative_df = _value_counts(df, value, [by]).selectExpr(
        "*",
        f"sum(_rows) OVER (PARTITION BY {by} ORDER BY {value}) AS _seen",
        f"sum(_rows) OVER (PARTITION BY {by}) AS _seen_total",
    )
    return summarise(
        cumulative_df,
        by,
        **{
            output_column: interpolated_quantile_sql(0.5, value, "_seen", "_seen_total")
        },
    )


def _value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return summarise(df.filter(f"{value} IS NOT NULL"), *by, value, _rows="count(*)")
