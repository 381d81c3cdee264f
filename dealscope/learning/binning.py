"""Discretise training features into blocks of bin indices, using one byte per value."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from dealscope.session import pickle_module_by_value
from dealscope.sources.scratch import materialize

pickle_module_by_value(__name__)

# Bin edges are the quantiles of at most this many training rows, sampled by the hash of their id.
# They are computed in a task to avoid collecting training rows to the driver.
EDGE_SAMPLE_ROWS = 20_000

# The binned table stores chunks of at most CHUNK_ROWS rows. Tasks concatenate them into blocks large enough
# to aggregate efficiently.
CHUNK_ROWS = 8192
BLOCK_ROWS = 32_768

# Arrays over the same rows: ``bins`` has shape (features, rows), ``label`` is 0 or 1, and ``draw`` is a hash of the id.
Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bins:
    """The inclusive upper edges of each feature's bins. Nulls go in an extra bin after the last one."""

    inputs: tuple[str, ...]
    edges: np.ndarray

    @property
    def null_bin(self) -> int:
        return self.edges.shape[1]

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], max_bins: int) -> Bins:
        """Fit one bin per distinct value for low-cardinality features, and quantile bins for the rest."""
        if not 2 <= max_bins <= np.iinfo(np.uint8).max:
            raise ValueError("an input has from 2 to 255 bins")

        def compute_edges(sample: pa.Table) -> pa.Table:
            edges = np.full((sample.num_columns, max_bins), sys.float_info.max)
            for feature_edges, column in zip(edges, sample.columns):
                values = column.to_numpy()
                values = values[np.isfinite(values)]
                cut_points = np.unique(values)[:-1]
                if len(cut_points) >= max_bins:
                    cut_points = np.unique(
                        np.quantile(
                            values, np.arange(1, max_bins) / max_bins, method="lower"
                        )
                    )
                feature_edges[: len(cut_points)] = cut_points
            return pa.table({"edges": [edges.tolist()]})

        sample_df = (
            df.filter("NOT is_held_out").orderBy(xxhash64("id")).limit(EDGE_SAMPLE_ROWS)
        )
        row = (
            sample_df.selectExpr(*_cast_to_double(inputs))
            .groupBy()
            .applyInArrow(compute_edges, "edges array<array<double>>")
            .first()
        )
        return cls(
            tuple(inputs),
            (
                np.array(row.edges)
                if row
                else np.full((len(inputs), max_bins), sys.float_info.max)
            ),
        )

    def blocks(self, df: DataFrame, num_partitions: int) -> tuple[RDD, RDD]:
        """Materialize the binned table and return RDDs of its training blocks and held-out blocks."""
        edges = self.edges

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[i : i + CHUNK_ROWS]
                for batch in batches
                for i in range(0, len(batch), CHUNK_ROWS)
            ):
                held_out, label, id_hash, *values = (
                    np.asarray(column) for column in chunk.columns
                )
                bins = np.array(list(map(_binned, edges, values)), np.uint8)
                for is_held_out in np.unique(held_out):
                    arrays = {"bins": bins, "label": label, "draw": id_hash}
                    packed = {
                        name: [array[..., held_out == is_held_out].tobytes()]
                        for name, array in arrays.items()
                    }
                    yield pa.record_batch({"is_held_out": [is_held_out], **packed})

        def unpack(row: Row) -> Block:
            label = np.frombuffer(row.label, np.int8)
            id_hash = np.frombuffer(row.draw, np.uint64)
            return {
                "bins": np.frombuffer(row.bins, np.uint8).reshape(-1, len(label)),
                "label": label,
                "draw": id_hash,
            }

        projected_df = df.selectExpr(
            "is_held_out",
            "tinyint(label)",
            "xxhash64(id) AS _draw",
            *_cast_to_double(self.inputs),
        )
        schema = "is_held_out boolean, bins binary, label binary, draw binary"
        binned_df = materialize(
            projected_df.repartition(num_partitions, "_draw").mapInArrow(pack, schema),
            "binned",
        )
        splits = binned_df.filter("NOT is_held_out"), binned_df.filter("is_held_out")
        return tuple(
            split.rdd.map(unpack).mapPartitions(_concat_chunks) for split in splits
        )


def _concat_chunks(pieces: Iterable[Block]) -> Iterator[Block]:
    def concat_buffer() -> Block:
        return {
            name: np.concatenate([chunk[name] for chunk in buffer], axis=-1)
            for name in buffer[0]
        }

    buffer, num_rows = [], 0
    for chunk in pieces:
        buffer.append(chunk)
        num_rows += len(chunk["label"])
        if num_rows >= BLOCK_ROWS:
            yield concat_buffer()
            buffer, num_rows = [], 0
    if buffer:
        yield concat_buffer()


def _binned(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), len(edges), np.searchsorted(edges[:-1], values))


def _cast_to_double(inputs: Sequence[str]) -> list[str]:
    return [f"double({name}) AS {name}" for name in inputs]
