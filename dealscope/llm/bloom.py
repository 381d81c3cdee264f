"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in about two bytes per key.

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``. A lookup probes successive
levels until the first miss, so the quantised count is never underestimated and only rarely overestimated.

The filter is built in shards of bounded size, and the number of shards grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.batches import (
    combine,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Each entry sets five bits in one 64-bit block, so a probe is a single memory read. False positive rate is about 1%.
BITS_PER_ENTRY = 12
NUM_HASHES = 5
MAX_LEVEL = 64
# Number of keys that a task buffers and pre-aggregates before emitting their counts.
MERGE_KEYS = 1 << 21
KEY_COUNTS_SCHEMA = "shard int, keys array<long>, counts array<int>"


class BloomFilter(NamedTuple):
    """One or more shards of a Bloom filter. Shard ``s`` is ``blocks[offsets[s]:offsets[s + 1]]``."""

    blocks: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> BloomFilter:
        """Build a single-shard filter from distinct ``keys`` and their ``counts``."""
        levels = quantize_counts(counts)
        blocks = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
        block_ids, masks = _blocks_and_masks(
            np.repeat(keys, levels), concat_ranges(1, levels), np.uint64(len(blocks))
        )
        np.bitwise_or.at(blocks, block_ids, masks)
        return cls(blocks, np.array([0, len(blocks)]))

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if it is absent. Probing stops at the key's entry in ``max_levels``."""
        key_levels = np.zeros(len(keys), np.int64)
        active = np.flatnonzero(max_levels > 0)
        level = 1
        shards = assign_shards(keys, len(self.offsets) - 1)
        shard_sizes = np.diff(self.offsets).view(np.uint64)
        while len(active):
            block_ids, masks = _blocks_and_masks(
                keys[active], level, shard_sizes[shards[active]]
            )
            active = active[
                self.blocks[self.offsets[shards[active]] + block_ids] & masks == masks
            ]
            key_levels[active] = level
            active = active[max_levels[active] > level]
            level = level + 1
        return key_levels


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert each count to its level, which is its bit length."""
    return np.frexp(counts)[1].astype(np.int64)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the mean of the counts that map to it."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys are also sorted by shard."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(np.int64)


def count_keys(batches: Iterable[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within a task, yielding ``KEY_COUNTS_SCHEMA`` batches for :func:`build_shards`."""
    pending: list[np.ndarray] = []
    for keys in batches:
        pending.append(keys)
        if sum(map(len, pending)) >= MERGE_KEYS:
            yield _key_count_batch(np.concatenate(pending), shards)
            pending = []
    if pending:
        yield _key_count_batch(np.concatenate(pending), shards)


def build_shards(key_counts: DataFrame) -> DataFrame:
    """Sum the partial counts and build the filter: one row per ``shard`` with its ``blocks`` and ``size`` in bytes."""

    def build_shard(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.append(keys, batch["keys"].flatten().to_numpy().view(np.uint64))
            order = np.argsort(keys, kind="stable")
            run_starts = run_offsets(keys[order])[:-1]
            counts = np.add.reduceat(
                np.append(counts, batch["counts"].flatten().to_numpy())[order],
                run_starts,
            )
            keys = keys[order[run_starts]]
        blocks = BloomFilter.of(keys, counts).blocks
        yield pa.record_batch(
            {
                "shard": pa.array(group_key),
                "size": [blocks.nbytes],
                "blocks": [blocks.tobytes()],
            }
        )

    # Shards are few and equally sized, so assign them to partitions round-robin; hash partitioning would cause skew.
    partitioned = key_counts.repartitionById(
        int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(
        build_shard, "shard int, size long, blocks binary"
    )


def collect_filter(filter_shards: DataFrame, shards: int) -> BloomFilter:
    """Collect the full filter to the driver one partition at a time. The caller must check its size first."""
    shard_sizes = np.ones(shards, np.int64)
    for shard, size in filter_shards.select("shard", "size").collect():
        shard_sizes[shard] = size // 8
    bloom = BloomFilter(
        np.zeros(shard_sizes.sum(), np.uint64), lengths_to_offsets(shard_sizes)
    )
    for shard, blocks in filter_shards.select("shard", "blocks").toLocalIterator():
        bloom.blocks[bloom.offsets[shard] : bloom.offsets[shard + 1]] = np.frombuffer(
            blocks, np.uint64
        )
    return bloom


def group_by_shard(keys: np.ndarray, shards: int, **value_columns: np.ndarray) -> dict:
    """Group sorted ``keys`` and the matching ``value_columns`` into list columns with one row per ``shard``."""
    shard_ids = assign_shards(keys, shards).astype(np.int32)
    offsets = run_offsets(shard_ids).astype(np.int32)
    columns = {"keys": keys.view(np.int64), **value_columns}
    return {"shard": shard_ids[offsets[:-1]]} | {
        name: pa.ListArray.from_arrays(offsets, columns[name]) for name in columns
    }


def probe_shards(queries: DataFrame, filter_shards: DataFrame) -> DataFrame:
    """Look up :func:`group_by_shard` rows in their shards, replacing ``keys`` with ``levels`` (one byte per key)."""

    def probe(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        blocks = np.frombuffer(
            shard["blocks"][0].as_py() if len(shard) else bytes(8), np.uint64
        )
        key_lists = shard_queries["keys"].combine_chunks()
        keys = key_lists.flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(key_lists.value_lengths().to_numpy()).tolist()
        levels = (
            BloomFilter(blocks, np.array([0, len(blocks)]))
            .levels(keys, np.full(len(keys), MAX_LEVEL))
            .astype(np.uint8)
        )
        packed_levels = [
            levels[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        return shard_queries.drop_columns("keys").append_column(
            "levels", pa.array(packed_levels, pa.binary())
        )

    schema = f"{queries.drop('keys').schema.toDDL()}, levels binary"
    return (
        queries.groupBy("shard")
        .cogroup(filter_shards.groupBy("shard"))
        .applyInArrow(probe, schema)
    )


def _key_count_batch(keys: np.ndarray, shards: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.record_batch(group_by_shard(keys, shards, counts=counts.astype(np.int32)))


def _blocks_and_masks(
    keys: np.ndarray, levels: np.ndarray | int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index within the shard and the bit mask for each (key, level) pair."""
    hashes = combine(keys, levels)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * shard_sizes >> np.uint64(32)).view(
        np.int64
    ), masks
