"""Word-level substring deduplication: use recompression to remove sequences that occur in an earlier document.

Recompression gives equal substrings the same interior symbols. Each window is anchored on one top-level symbol
determined only by its own words, so a duplicate window shows up as a symbol shared across documents. Only the words
around shared symbols are then shuffled and compared (see :mod:`dealscope.llm.passages`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.batches import (
    SPAN,
    combine,
    covered_spans,
    gaps_between,
    concat_ranges,
    batched_text_udf,
)
from dealscope.llm.passages import (
    MAX_PASSAGES_PER_ANCHOR,
    Passages,
    passage_windows,
    repeated_windows,
)
from dealscope.llm.recompression import recompress
from dealscope.llm.tables import rows_with_texts, select_texts, with_text
from dealscope.llm.words import (
    Words,
    split_words,
    window_hashes,
    assign_window_ids,
    window_starts,
)
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Each round makes symbols a third longer, and a symbol's support is about three times its length.
GROWTH_PER_ROUND = 4 / 3
SUPPORT_PER_WORD = 3
UNANCHORED = np.uint64(2**64 - 1)
CLEANED_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(SPAN),
        "kept": pa.binary(),
    }
)


def remove_repeated_words(
    docs: DataFrame, window: int = 13, max_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and those
    within a document are kept. ``max_passages`` limits memory per task and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal half-open ranges of
    removed words) and ``kept_text``, the remaining words joined by single spaces.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Null ids sort last. Empty input returns an empty result.
    """
    return _clean_documents(docs, window, max_passages).selectExpr(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        "cut.spans",
        "CAST(cut.kept AS STRING) AS kept_text",
    )


def strip_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`remove_repeated_words`, preserving all other columns.

    Texts without duplicates are unchanged, including their whitespace, and nulls stay null.
    """
    cleaned = _clean_documents(docs, window, MAX_PASSAGES_PER_ANCHOR)
    return with_text(
        cleaned, "if(cut.n_removed > 0, CAST(cut.kept AS STRING), row.text)"
    )


def _clean_documents(docs: DataFrame, window: int, max_passages: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")

    def remove_spans(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), covered_spans(windows, window)):
            words = text.split()
            cleaned_text = b" ".join(
                b" ".join(words[start:end])
                for start, end in gaps_between(spans, len(words))
            )
            rows.append(
                (
                    len(words),
                    sum(end - start for start, end in spans),
                    spans,
                    cleaned_text,
                )
            )
        return pa.array(rows, CLEANED_SCHEMA)

    duplicates = repeated_windows(
        select_texts(docs),
        SymbolAnchorStrategy(window),
        keep_first=True,
        max_passages=max_passages,
    )
    joined = rows_with_texts(docs).join(duplicates, "doc_key", "left")
    return joined.withColumn(
        "cut", batched_text_udf(remove_spans, CLEANED_SCHEMA)("text", "windows")
    )


@dataclass(frozen=True)
class SymbolAnchorStrategy:
    """Anchors ``width``-word windows on recompression symbols, falling back to the full-window hash for hot anchors."""

    width: int
    levels = 2

    def sightings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor once per document, since only cross-document duplicates matter."""
        [passages] = self.passages(texts, 0)
        _, first_idx = np.unique(
            combine(passages.anchors, passages.rows), return_index=True
        )
        return passages.rows[first_idx], passages.anchors[first_idx]

    def passages(self, texts: pa.Array, level: int) -> Iterator[Passages]:
        words = split_words(texts)
        starts, rows = window_starts(words.offsets, self.width)
        anchors = self._anchors(words, level)[starts]
        first_idx, last_idx = passage_windows(rows, anchors)
        begin = words.starts[starts[first_idx]]
        end = words.ends[starts[last_idx] + self.width - 1]
        positions = starts[first_idx] - words.offsets[rows[first_idx]]
        yield Passages(
            rows[first_idx], positions, anchors[first_idx], begin, end, words.data
        )

    def name_windows(
        self, passage_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(passage_texts)
        starts, rows = window_starts(words.offsets, self.width)
        return (
            rows,
            starts - words.offsets[rows],
            assign_window_ids(words, starts, self.width),
        )

    def _anchors(self, words: Words, level: int) -> np.ndarray:
        """Return each window's anchor: the minimum hash of the symbols it determines, or else the full-window hash.

        Each symbol is hashed with its support, which must span at least half a window to keep chance matches rare.
        """
        hashes = words.hashes()
        half_width = max(1, self.width // 2)
        full_hashes = window_hashes(hashes, self.width)
        if level:
            return full_hashes
        rounds = max(
            1, math.ceil(math.log(half_width / SUPPORT_PER_WORD, GROWTH_PER_ROUND))
        )
        symbols, _, low, high = recompress(hashes, rounds)
        is_valid = (
            (high - low >= half_width)
            & (high - low <= self.width)
            & (low >= 0)
            & (high <= len(hashes))
        )
        symbols = symbols[is_valid]
        low = low[is_valid]
        high = high[is_valid]
        half_hashes = window_hashes(hashes, half_width)
        context_hashes = combine(
            combine(symbols, half_hashes[low]), half_hashes[high - half_width]
        )

        first_windows = np.maximum(high - self.width, 0)
        n_windows = low - first_windows + 1
        anchors = np.full(len(hashes), UNANCHORED)
        np.minimum.at(
            anchors,
            concat_ranges(first_windows, n_windows),
            np.repeat(context_hashes, n_windows),
        )
        return np.where(anchors == UNANCHORED, full_hashes, anchors)
