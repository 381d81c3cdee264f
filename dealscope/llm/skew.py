"""Salted join of group members to their group's representative text, for skewed group sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_UNSALTED_GROUP_SIZE = 16


def salted_join(
    members: DataFrame, representatives: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Join ``members`` to ``representatives``, which has one row per ``group_col``. Both need a ``group_size`` column.

    Large groups are salted by a hash of ``member_col``, and the representative is replicated to each salt bucket. The
    bucket count scales with the square root of the group size, keeping both bucket size and replication well below it.
    AQE only splits partitions of hundreds of megabytes, which is too coarse when every pair is expensive to compare.
    """
    n_buckets = f"ceil(sqrt(group_size / {MAX_UNSALTED_GROUP_SIZE}))"
    salted = members.selectExpr(
        "* EXCEPT (group_size)", f"pmod(xxhash64({member_col}), {n_buckets}) AS part"
    )
    replicated = representatives.selectExpr(
        "* EXCEPT (group_size)", f"explode(sequence(0L, {n_buckets} - 1)) AS part"
    )
    return salted.join(replicated, [group_col, "part"]).drop("part")
