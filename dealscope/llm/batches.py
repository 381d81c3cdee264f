"""Array helpers for the work that tasks do on one batch of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Tasks work on about this many bytes of text at once. A longer text is a batch of its own.
BATCH_BYTES = 1 << 20

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair, of which ``first`` is already a hash."""
    return mix64(
        first * GOLDEN_RATIO_64 + np.asarray(second).astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the stretch that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length - 1`` of all stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the maximal runs in which no column changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is faster here than the hash table behind ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal half-open spans that ``spans`` cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def covered_spans(windows: pa.ListArray, width: int) -> Iterator[list[tuple[int, int]]]:
    """Per row, the merged spans that its runs of windows (``first``, ``last``) cover. A null row has none."""
    runs = windows.flatten()
    spans = list(
        zip(
            runs.field("first").to_numpy().tolist(),
            (runs.field("last").to_numpy() + width).tolist(),
        )
    )
    cuts = lengths_to_offsets(
        pc.list_value_length(windows).fill_null(0).to_numpy()
    ).tolist()
    return (merge_spans(spans[start:end]) for start, end in zip(cuts, cuts[1:]))


def gaps_between(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """What merged ``spans`` leave of ``length`` positions."""
    edges = [0, *(edge for span in spans for edge in span), length]
    return [(start, end) for start, end in zip(edges[::2], edges[1::2]) if start < end]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def byte_sort_keys(data: bytes, overhang: int = 0) -> np.ndarray:
    """The eight bytes from each position as a number that sorts as they do. Zeros follow the data."""
    return np.ndarray(
        len(data) + overhang, ">u8", data + bytes(overhang + 8), strides=(1,)
    )


def slice_by_bytes(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut an array of texts into stretches of about ``size`` bytes."""
    lengths = pc.binary_length(texts).to_numpy()
    cuts = run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, cuts, cuts[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``column``."""
    return (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch[column], size)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the cuts between non-empty batches that are sorted by ``key`` so that they divide no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Each run of rows with the same ``key`` as a batch of its own."""
    for groups in align_batches_to_groups(batches, key):
        cuts = run_offsets(groups[key].to_numpy()).tolist()
        yield from (groups[start:end] for start, end in zip(cuts, cuts[1:]))


def batched_text_udf(
    compute: Callable[..., pa.Array], returns: pa.DataType
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to small batches. Its first argument is the texts."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[rows] for column in columns))
                for rows in slice_by_bytes(columns[0])
            ]
        )

    apply.__name__ = compute.__name__
    return arrow_udf(apply, from_arrow_type(returns))
