"""Top-N rows per key, and distributed running totals for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, desc

from dealscope.operators.frames import summarise
from dealscope.sources.scratch import materialize

# Maximum number of 64-bit words in the duplicate-key bitmap, regardless of table size.
SIEVE_WORDS = 1 << 20


def top_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the ``rank`` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return frame.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {limit}"
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_per_key(frame, keys, order, 1, "_rank").drop("_rank")


def sieved_first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, for wide rows that are cheap to read. Scans ``frame`` three times.

    Key hashes are counted first, and duplicates are flagged in a bitmap. Unflagged rows have unique keys and skip
    the shuffle. A saturated bitmap loses this optimisation but does not affect correctness.
    """
    hashed_df = frame.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    word_index = f"pmod(shiftright(_hash, 6), {SIEVE_WORDS}) AS _word"
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    duplicate_hashes = summarise(hashed_df, "_hash", rows="count(*)").filter("rows > 1")
    bitmap = summarise(duplicate_hashes, word_index, _bits=f"bit_or({bit_mask})")
    flagged_df = hashed_df.selectExpr("*", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_unique = f"coalesce(_bits & {bit_mask}, 0) = 0"
    unique_df, candidates_df = (
        flagged_df.filter(condition).select(*frame.columns)
        for condition in (is_unique, f"NOT {is_unique}")
    )
    return unique_df.unionByName(first_per_key(candidates_df, keys, order))


def running_totals(
    frame: DataFrame, order: Sequence[str], by: Sequence[str] = (), **amounts: str
) -> DataFrame:
    """For each ``name="amount"``, add the inclusive running sum as ``name`` and the group total as ``<name>_total``.

    ``order`` lists sort columns, each optionally followed by `` DESC``, that must be unique within a ``by`` group.
    Rows are range-partitioned about evenly and summed within each partition, so only one subtotal per partition goes
    through a group-wide window. Range boundaries are sampled, so the partitioned data is materialized before reuse.
    """
    partitioned_df = frame.repartitionByRange(*map(_sort_column, [*by, *order]))
    sliced_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    sliced_df = sliced_df.selectExpr(
        "*", f"struct({', '.join([*by, '_range'])}) AS _slice"
    )

    group_window = (
        f"PARTITION BY {', '.join(f'_slice.{column}' for column in by)}" if by else ""
    )
    preceding_window = f"{group_window} ORDER BY _slice._range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    subtotals = summarise(
        sliced_df,
        "_slice",
        **{name: f"sum({amount})" for name, amount in amounts.items()},
    )
    offsets = subtotals.selectExpr(
        "_slice",
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS _before_{name}"
            for name in amounts
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in amounts),
    )

    slice_window = (
        f"PARTITION BY _slice ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    return sliced_df.join(offsets, "_slice").selectExpr(
        *frame.columns,
        *(
            f"_before_{name} + sum({amount}) OVER ({slice_window}) AS {name}"
            for name, amount in amounts.items()
        ),
        *(f"{name}_total" for name in amounts),
    )


def _sort_column(term: str) -> Column:
    return desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else asc(term)
