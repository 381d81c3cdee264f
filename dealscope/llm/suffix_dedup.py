"""Byte-level substring deduplication: use suffix arrays to remove every long substring repeated in a corpus.

The corpus's suffix array is built in shards. Suffixes are partitioned by the minimizer of their first ``min_bytes``
bytes, so those sharing a prefix of that length land in the same shard (see :mod:`dealscope.llm.passages`). Each shard
runs a two-stage suffix sort and finds duplicates from the longest common prefixes of adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.batches import (
    GOLDEN_RATIO_64,
    SPAN,
    concat_texts,
    covered_spans,
    gaps_between,
    mix64,
    byte_sort_keys,
    batched_text_udf,
)
from dealscope.llm.passages import (
    MAX_PASSAGES_PER_ANCHOR,
    Passages,
    passage_windows,
    repeated_windows,
)
from dealscope.llm.suffix_array import common_prefix_lengths, sort_suffixes
from dealscope.llm.tables import rows_with_texts, select_texts, with_text
from dealscope.llm.words import window_starts
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Anchor length at each level, as a fraction of the window. Shorter anchors produce fewer, longer passages.
ANCHOR_SHARES = (0.2, 0.8, 0.96, 1.0)
BLOCK_WINDOWS = 1 << 17
CLEANED_SCHEMA = pa.struct(
    {"n_removed": pa.int64(), "spans": pa.list_(SPAN), "kept_bytes": pa.binary()}
)
KEPT_TEXT = "make_valid_utf8(CAST(cut.kept_bytes AS STRING))"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, max_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, within or across documents, even if they overlap. Matches are detected on the original
    input and never cross document boundaries. ``max_passages`` limits memory per task and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal half-open ranges of
    removed bytes), ``kept_bytes``, and ``kept_text``, in which a character split by a span becomes U+FFFD.

    Null text is treated as empty. Ids do not affect matching, so they may be null or non-unique, and a duplicate row
    counts as another occurrence of its text. Empty input returns an empty result.
    """
    return _clean_documents(docs, min_bytes, max_passages).selectExpr(
        "doc_id",
        "CAST(octet_length(text) AS BIGINT) AS n_bytes",
        "cut.*",
        f"{KEPT_TEXT} AS kept_text",
    )


def strip_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`remove_repeated_bytes`, preserving all other columns.

    Texts without duplicates are unchanged, and nulls stay null.
    """
    cleaned = _clean_documents(docs, min_bytes, MAX_PASSAGES_PER_ANCHOR)
    return with_text(cleaned, f"if(cut.n_removed > 0, {KEPT_TEXT}, row.text)")


def _clean_documents(docs: DataFrame, min_bytes: int, max_passages: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")

    def remove_spans(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), covered_spans(windows, min_bytes)):
            cleaned_text = b"".join(
                text[start:end] for start, end in gaps_between(spans, len(text))
            )
            rows.append((len(text) - len(cleaned_text), spans, cleaned_text))
        return pa.array(rows, CLEANED_SCHEMA)

    duplicates = repeated_windows(
        select_texts(docs),
        MinimizerAnchorStrategy(min_bytes),
        keep_first=False,
        max_passages=max_passages,
    )
    joined = rows_with_texts(docs).join(duplicates, "doc_key", "left")
    return joined.withColumn(
        "cut", batched_text_udf(remove_spans, CLEANED_SCHEMA)("text", "windows")
    )


@dataclass(frozen=True)
class MinimizerAnchorStrategy:
    """Anchors ``width``-byte windows on minimizers and compares them using a suffix array."""

    width: int
    levels = len(ANCHOR_SHARES)

    def sightings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and hash of every occurrence of a window's minimizer. A self-repeating passage has several."""
        data, offsets = concat_texts(texts)
        rows = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for base, starts, _, hashes, minima in self._blocks(data, offsets, 0):
            padding = len(hashes) - len(minima)
            padded_minima = np.zeros(len(hashes) + padding, np.uint64)
            padded_minima[starts + padding] = minima[starts]
            positions = np.flatnonzero(
                _sliding_extreme(np.maximum, padded_minima, padding + 1) == hashes
            )
            rows.append(np.searchsorted(offsets, base + positions, "right") - 1)
            anchors.append(hashes[positions])
        return np.concatenate(rows), np.concatenate(anchors)

    def passages(self, texts: pa.Array, level: int) -> Iterator[Passages]:
        data, offsets = concat_texts(texts)
        for base, starts, rows, _, minima in self._blocks(data, offsets, level):
            first_idx, last_idx = passage_windows(rows, minima[starts])
            begin = base + starts[first_idx]
            end = base + starts[last_idx] + self.width
            yield Passages(
                rows[first_idx],
                begin - offsets[rows[first_idx]],
                minima[starts[first_idx]],
                begin,
                end,
                data,
            )

    def name_windows(
        self, passage_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign equal windows the same id. They are adjacent once the suffix array is filtered to window starts."""
        data, offsets = concat_texts(passage_texts)
        starts, rows = window_starts(offsets, self.width)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[starts] = True
        suffix_array = sort_suffixes(data, self.width)
        suffix_array = suffix_array[is_window_start[suffix_array]]
        window_ids = np.zeros(len(data), np.int64)
        window_ids[suffix_array[1:]] = np.cumsum(
            common_prefix_lengths(data, suffix_array, self.width) < self.width
        )
        return rows, starts - offsets[rows], window_ids[starts]

    def _blocks(self, data: bytes, offsets: np.ndarray, level: int) -> Iterator[tuple]:
        """Yield the offset, window starts, row indices, n-gram hashes and sliding minima of each bounded-size block."""
        anchor_bytes = max(1, round(ANCHOR_SHARES[level] * self.width))
        for base in range(0, len(data) - self.width + 1, BLOCK_WINDOWS):
            block = data[base : base + BLOCK_WINDOWS + self.width - 1]
            starts, rows = window_starts(
                np.clip(offsets - base, 0, len(block)), self.width
            )
            hashes = _gram_hashes(block, anchor_bytes)
            yield base, starts, rows, hashes, _sliding_extreme(
                np.minimum, hashes, self.width - anchor_bytes + 1
            )


def _gram_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes, doubling the number of bytes covered at each step."""
    covered = min(length, 8)
    hashes = mix64(
        byte_sort_keys(data)[: len(data) - covered + 1] >> np.uint64(64 - 8 * covered)
    )
    while step := min(covered, length - covered):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return mix64(hashes)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = reducer(values[:-step], values[step:])
        covered += step
    return values
