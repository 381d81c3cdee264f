"""Skew-tolerant joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dealscope.operators.frames import union_by_name
from dealscope.sources.scratch import new_folder

BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and, if it is small on disk, add a broadcast hint so that joins avoid a shuffle.

    Adaptive query execution (AQE) only learns the size of an aggregate after shuffling the other side too.
    """
    scratch_dir = new_folder(df.sparkSession, "lookup")
    df.write.parquet(scratch_dir.uri)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(scratch_dir.uri)
    return (
        broadcast(materialized_df)
        if scratch_dir.size() <= BROADCAST_BYTES
        else materialized_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``, whose join keys may be skewed.

    AQE broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits the skewed partitions of ``df``.
    Splitting requires both sides to come directly from a shuffle, which is not the case when ``lookup_df`` was
    just grouped by the same keys. Adding a hash of the keys to the join condition forces that shuffle.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _digest"
    joined_df = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_digest", *keys], how
    )
    return joined_df.drop("_digest")


def as_of_join(
    df: DataFrame, changes_df: DataFrame, key: str, day: str, changed_on: str
) -> DataFrame:
    """Join each row to the latest change for its key on or before ``day``. Unmatched rows get nulls.

    Both sides must have at most one row per key and day. They are unioned and forward-filled per key, which avoids
    a range join and bounds each window partition by the number of calendar days.
    """
    change_columns = ", ".join(column for column in changes_df.columns if column != key)
    timeline_df = union_by_name(
        [
            df.selectExpr("*", f"{day} AS _day", "true AS _is_row"),
            changes_df.filter(
                f"{changed_on} IS NOT NULL AND {key} IS NOT NULL"
            ).selectExpr(
                key,
                f"{changed_on} AS _day",
                "false AS _is_row",
                f"struct({change_columns}) AS _change",
            ),
        ]
    )
    window = f"PARTITION BY {key} ORDER BY _day, _is_row ROWS UNBOUNDED PRECEDING"
    return (
        timeline_df.selectExpr("*", f"last(_change, true) OVER ({window}) AS _current")
        .filter("_is_row")
        .selectExpr(*df.columns, "_current.*")
    )
