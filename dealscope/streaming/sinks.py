"""Exactly-once streaming sinks that write to a store."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealscope.functions.sql import is_in
from dealscope.operators.frames import create_empty_df, union_by_name
from dealscope.operators.ordering import first_per_key
from dealscope.sources.store import Commit, Log, Store, Table, read_commits

LAYER = "live"

# Compact changes into a snapshot after this many batches to limit how many commits a reader has to merge.
SNAPSHOT_EVERY = 16

# A write of n rows is hash-partitioned by key into about sqrt(n / BUCKET_SCALE) buckets.
# The bucket count is encoded in the name of the bucket column.
BUCKET_SCALE = 256
BUCKET_PREFIX = "bucket_of_"


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``process_batch``.

    ``every`` is the trigger interval. Without one, the query processes the available files and stops.
    Checkpoints are kept in the store, so a restarted job replays at most its last batch, with the same batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = store.root / "checkpoints" / name
    writer = (
        stream.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", checkpoint.uri).start()


def append_batch(
    log: Log, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a batch idempotently and return the stored rows.

    A replayed batch is still evaluated, because Spark only commits streaming state when the rows are consumed.
    """
    if log.find(str(batch_id)):
        rows.write.format("noop").mode("append").save()
    return log.append(rows, str(batch_id), partition_by)


class KeyedTable:
    """A merge-on-read table with one row per key, where the cost of a batch scales with the rows it touches.

    Each batch writes only its changed rows, which readers merge. Rows are bucketed by a hash of the first key column,
    so key lookups scan only the matching partitions. A snapshot covers a range of batches and is rewritten only once
    the later changes have grown to its size.
    """

    def __init__(self, store: Store, name: str, keys: Sequence[str], schema: str):
        self._spark = store.spark
        self._keys = list(keys)
        self._schema = schema
        self._changes = Log(store.root / LAYER / name / "changes")
        self._snapshots = Table(store.root / LAYER / name / "snapshots")

    def upsert(
        self, rows: DataFrame, batch_id: int, expected_rows: int = 0
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the stored rows. Replaying a batch is a no-op.

        For tables that serve key lookups, pass an approximate ``expected_rows``, which determines the bucket count.
        """
        bucketed_df, bucket_cols = self._filed(
            rows.selectExpr("*", f"{batch_id}L AS _batch"), expected_rows
        )
        stored_df = append_batch(self._changes, bucketed_df, batch_id, bucket_cols)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            self._fold(batch_id)
        return stored_df.select(*rows.columns)

    def read(
        self, among: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the current rows, or the rows as they were prior to batch ID ``before``.

        ``among`` restricts the result to the given values of the first key column.
        """
        changes, snapshots = self._parts(before)
        return (
            self._merged(changes + snapshots, among)
            if changes or snapshots
            else create_empty_df(self._spark, self._schema)
        )

    def _parts(self, before: float) -> tuple[list[Commit], list[Commit]]:
        """Return the uncompacted changes and the snapshots that cover batch IDs below ``before``, newest first."""
        snapshots, upper_bound = [], before
        for snapshot in takewhile(lambda _: upper_bound > 0, self._snapshots.commits()):
            if _snapshot_batch_range(snapshot)[-1] < upper_bound:
                snapshots.append(snapshot)
                upper_bound = _snapshot_batch_range(snapshot)[0]
        last_compacted_id = _snapshot_batch_range(snapshots[0])[-1] if snapshots else -1
        uncompacted = takewhile(
            lambda commit: int(commit.label) > last_compacted_id,
            self._changes.commits(),
        )
        return [
            commit for commit in uncompacted if int(commit.label) < before
        ], snapshots

    def _fold(self, batch_id: int) -> None:
        to_compact, snapshots = self._parts(batch_id + 1)
        if not to_compact:
            return
        while snapshots and snapshots[0].folder.size() <= sum(
            commit.folder.size() for commit in to_compact
        ):
            to_compact.append(snapshots.pop(0))
        merged_df = self._merged(to_compact, None).selectExpr(
            "*", f"{batch_id}L AS _batch"
        )
        bucketed_df, bucket_cols = self._filed(
            merged_df,
            union_by_name(read_commits([commit]) for commit in to_compact).count(),
        )
        self._snapshots.replace(
            bucketed_df,
            f"{_snapshot_batch_range(snapshots[0]).stop if snapshots else 0}-{batch_id}",
            bucket_cols,
        )

    def _merged(self, commits: Sequence[Commit], among: DataFrame | None) -> DataFrame:
        *delta_dfs, base_df = self._scans(commits, among)
        if not delta_dfs:
            return base_df.drop("_batch")
        # The oldest commit is by far the largest, so filter it with an anti join to avoid sorting it.
        changed_df = first_per_key(
            union_by_name(delta_dfs), self._keys, ["_batch DESC"]
        )
        key_expr = f"struct({', '.join(self._keys)}) AS _key"
        unchanged_df = base_df.selectExpr("*", key_expr).join(
            changed_df.selectExpr(key_expr), "_key", "left_anti"
        )
        return unchanged_df.drop("_key", "_batch").unionByName(
            changed_df.drop("_batch")
        )

    def _scans(
        self, commits: Sequence[Commit], among: DataFrame | None
    ) -> list[DataFrame]:
        bucketed_commits = [
            (df, _bucket_count(df))
            for df in (read_commits([commit]) for commit in commits)
        ]
        if among is None:
            return [
                df.drop(f"{BUCKET_PREFIX}{num_buckets}")
                for df, num_buckets in bucketed_commits
            ]
        finest_bucket_expr = self._bucket(
            max(num_buckets for _, num_buckets in bucketed_commits)
        )
        lookup_buckets = [
            bucket
            for (bucket,) in among.selectExpr(finest_bucket_expr).distinct().collect()
        ]
        scans = []
        for df, num_buckets in bucketed_commits:
            bucket_col = f"{BUCKET_PREFIX}{num_buckets}"
            if num_buckets > 1:
                df = df.filter(
                    is_in(
                        bucket_col,
                        sorted({bucket % num_buckets for bucket in lookup_buckets})
                        or [None],
                    )
                )
            scans.append(
                df.join(among, among.columns, "left_semi").select(
                    *df.drop(bucket_col).columns
                )
            )
        return scans

    def _filed(
        self, rows: DataFrame, expected_rows: int
    ) -> tuple[DataFrame, list[str]]:
        """Add a bucket column and return the DataFrame with its partition columns.

        Bucket counts are powers of two, so a row's bucket at any smaller count can be derived with a modulo.
        """
        num_buckets = 1 << max(
            math.isqrt(expected_rows // BUCKET_SCALE).bit_length() - 1, 0
        )
        bucket_col = f"{BUCKET_PREFIX}{num_buckets}"
        bucketed_df = rows.selectExpr(
            "*", f"{self._bucket(num_buckets)} AS {bucket_col}"
        )
        return (
            bucketed_df.hint("rebalance", bucket_col)
            if num_buckets > 1
            else bucketed_df
        ), [bucket_col]

    def _bucket(self, count: int) -> str:
        return f"pmod(xxhash64({self._keys[0]}), {count})"


def _snapshot_batch_range(snapshot: Commit) -> range:
    first, _, last = snapshot.label.rpartition("-")
    return range(int(first or 0), int(last) + 1)


def _bucket_count(rows: DataFrame) -> int:
    return next(
        (
            int(name.removeprefix(BUCKET_PREFIX))
            for name in rows.columns
            if name.startswith(BUCKET_PREFIX)
        ),
        1,
    )
