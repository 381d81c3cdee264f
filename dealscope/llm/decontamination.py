"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a generalised suffix automaton, which is broadcast. Tasks stream each
document's words through it and track the longest match ending at every word, so the corpus is read once and never
shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_type

from dealscope.llm.automaton import ROOT, SuffixAutomaton
from dealscope.llm.batches import (
    GOLDEN_RATIO_64,
    SPAN,
    gaps_between,
    merge_spans,
    batched_text_udf,
)
from dealscope.llm.tables import DOC_ID, TEXT_BYTES, materialize
from dealscope.llm.words import ALPHANUMERIC, Words, split_words
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

PAIR_TABLE_BITS = 22
CONTAMINATION_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "hit_spans": pa.list_(SPAN),
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.binary(),
    }
)


class Limits(NamedTuple):
    """Match thresholds and the size limit for each automaton.

    A match counts as a hit if it is at least ``window`` words long or covers the fraction ``item_coverage`` of its
    item. By default, an item shorter than the window must therefore match in full. A benchmark larger than
    ``automaton_bytes`` is split into several automata, each with its own pass over the corpus; the result is the same.
    """

    window: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 1 << 20

    def width(self, n_item_words: int) -> int:
        return max(1, min(self.window, math.ceil(self.item_coverage * n_item_words)))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Find the word spans in each document that match a passage in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` in words, ``hit_spans`` (half-open, in words),
    ``item_ids`` (as sorted strings) and ``clean_text``, which is the text with the hit spans removed.

    Null or empty text has no words, in both documents and items. Duplicate documents each produce a row. Items that
    share an id count as one, and an item with a null id produces hits but is not listed. An empty benchmark produces
    no hits.
    """
    return _scan_documents(
        docs.selectExpr(f"{DOC_ID} AS doc_id", "text"), benchmark, limits
    ).selectExpr(
        "row.doc_id",
        *(
            f"found.{field.name}"
            for field in CONTAMINATION_SCHEMA
            if field.name != "remainder"
        ),
        "coalesce(CAST(found.remainder AS STRING), row.text) AS clean_text",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    limits: Limits = Limits(),
) -> DataFrame:
    """Remove hit spans from ``text`` and drop documents whose contaminated word fraction exceeds ``max_hit_share``.

    Other columns and documents without hits are unchanged. With ``max_hit_share=0``, any hit drops the document.
    """
    retained_df = _scan_documents(docs, benchmark, limits).where(
        col("found.n_hit") <= max_hit_share * col("found.n_words")
    )
    clean_text = expr("coalesce(CAST(found.remainder AS STRING), row.text)")
    return retained_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _scan_documents(docs: DataFrame, benchmark: DataFrame, limits: Limits) -> DataFrame:
    """Return each document as a ``row`` struct, with its contamination results in ``found``."""
    spark = docs.sparkSession
    result_type = from_arrow_type(CONTAMINATION_SCHEMA).simpleString()
    scanned_df = docs.selectExpr(
        "struct(*) AS row",
        f"{TEXT_BYTES} AS text",
        f"CAST(NULL AS {result_type}) AS found",
    )
    for pass_idx, items in enumerate(_item_groups(benchmark, limits.automaton_bytes)):
        index_bc = spark.sparkContext.broadcast(
            tuple(_BenchmarkIndex.of(items, limits))
        )

        def scan_batch(
            texts: pa.Array, previous_results: pa.Array, index_bc=index_bc
        ) -> pa.Array:
            return _BenchmarkIndex(*index_bc.value).scan(texts, previous_results)

        # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
        result_col = batched_text_udf(
            scan_batch, CONTAMINATION_SCHEMA
        ).asNondeterministic()("text", "found")
        scanned_df = (
            materialize(scanned_df, "scanned") if pass_idx else scanned_df
        ).withColumn("found", result_col)
    return scanned_df


def _item_groups(benchmark: DataFrame, target_bytes: int) -> Iterator[list[Row]]:
    """Yield items in groups of about ``target_bytes``, fetching one partition at a time. Yields at least one group."""
    items_df = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id", f"{TEXT_BYTES} AS text"
    ).where("text != X''")
    group, group_bytes = [], 0
    for item in items_df.toLocalIterator():
        if group and group_bytes + len(item.text) > target_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(item)
        group_bytes += len(item.text)
    yield group


class _BenchmarkIndex(NamedTuple):
    """A suffix automaton and its lookup tables, stored as plain types so that workers can deserialise them."""

    vocabulary: pa.Array
    automaton: tuple
    # For each state, the (width, item ids) of the windows that are suffixes of its longest word sequence.
    windows: list[tuple[tuple[int, set], ...]]
    # Masks of the hashed bigrams that occur in an item, and of the words that count as single-word hits.
    known_pairs: np.ndarray
    lone_hits: np.ndarray

    @classmethod
    def of(cls, items: list[Row], limits: Limits) -> _BenchmarkIndex:
        words = split_words(
            pa.array([item.text for item in items], pa.binary()),
            ALPHANUMERIC,
            lower=True,
        )
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        sequences = [
            word_ids[start:end].tolist()
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        automaton = SuffixAutomaton.of(sequences)

        direct_windows: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item, sequence in zip(items, sequences):
            width = limits.width(len(sequence))
            for state in automaton.window_states(sequence, width):
                direct_windows[state][width].add(item.item_id)
        windows: list[tuple] = [()] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            windows[state] = (
                tuple(direct_windows.get(state, {}).items())
                + windows[automaton.links[state]]
            )

        known_pairs = np.zeros(1 << PAIR_TABLE_BITS, bool)
        known_pairs[_pair_slots(word_ids)] = True
        single_word_hits = np.zeros(len(encoded.dictionary) + 1, bool)
        for word_id, state in automaton.moves[ROOT].items():
            single_word_hits[word_id] = 1 in direct_windows.get(state, ())
        return cls(
            encoded.dictionary, tuple(automaton), windows, known_pairs, single_word_hits
        )

    def scan(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Scan a batch of texts and merge the matches with ``previous_results`` from other automata."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        longest_matches = np.minimum(
            np.diff(np.searchsorted(np.flatnonzero(word_ids >= 0), words.offsets)), 1
        ).tolist()
        spans = defaultdict(list)
        matched_item_ids = defaultdict(set)
        automaton = SuffixAutomaton(*self.automaton)
        word_stream = word_ids.tolist()
        for text_idx, text_offset, start, end in self._stretches(words, word_ids):
            for position, (state, length) in enumerate(
                automaton.matches(word_stream[start:end]), start - text_offset + 1
            ):
                if length > longest_matches[text_idx]:
                    longest_matches[text_idx] = length
                for width, item_ids in self.windows[state]:
                    if width <= length:
                        spans[text_idx].append((position - width, position))
                        matched_item_ids[text_idx] |= item_ids

        rows = []
        for text_idx, (n_words, previous) in enumerate(
            zip(np.diff(words.offsets).tolist(), previous_results.to_pylist())
        ):
            if previous:
                spans[text_idx] += [
                    (span["start"], span["end"]) for span in previous["hit_spans"]
                ]
                matched_item_ids[text_idx].update(previous["item_ids"])
                longest_matches[text_idx] = max(
                    longest_matches[text_idx], previous["longest_match"]
                )
            hit_spans = merge_spans(spans[text_idx])
            clean_text = (
                _remove_hit_spans(texts[text_idx : text_idx + 1], hit_spans)
                if hit_spans
                else None
            )
            n_hit = sum(end - start for start, end in hit_spans)
            rows.append(
                (
                    n_words,
                    n_hit,
                    longest_matches[text_idx],
                    hit_spans,
                    sorted(matched_item_ids[text_idx] - {None}),
                    clean_text,
                )
            )
        return pa.array(rows, CONTAMINATION_SCHEMA)

    def _stretches(
        self, words: Words, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the candidate spans to scan as (text index, offset of the text's first word, start, end).

        A match cannot cross a bigram that is absent from the benchmark, so the word stream is split at those bigrams.
        Isolated words are skipped unless they are single-word hits.
        """
        continues_span = np.zeros(len(word_ids) + 1, bool)
        continues_span[1:-1] = (
            self.known_pairs[_pair_slots(word_ids)]
            & (word_ids[1:] >= 0)
            & (word_ids[:-1] >= 0)
        )
        continues_span[words.offsets] = False
        is_single_word_hit = self.lone_hits[word_ids]
        starts = np.flatnonzero(
            ~continues_span[:-1] & (continues_span[1:] | is_single_word_hit)
        )
        ends = (
            np.flatnonzero(
                ~continues_span[1:] & (continues_span[:-1] | is_single_word_hit)
            )
            + 1
        )
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        return zip(
            text_indices.tolist(),
            words.offsets[text_indices].tolist(),
            starts.tolist(),
            ends.tolist(),
        )


def _pair_slots(word_ids: np.ndarray) -> np.ndarray:
    hashes = word_ids.astype(np.uint64) * GOLDEN_RATIO_64
    return (
        (hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]) >> np.uint64(64 - PAIR_TABLE_BITS)
    ).view(np.int64)


def _remove_hit_spans(text: pa.Array, hit_spans: list[tuple[int, int]]) -> bytes:
    """Remove each hit span from a single text, from the start of the span's first word to the end of its last."""
    words = split_words(text, ALPHANUMERIC)
    byte_spans = [
        (words.starts[start], words.ends[end - 1]) for start, end in hit_spans
    ]
    return b"".join(
        words.data[start:end]
        for start, end in gaps_between(byte_spans, len(words.data))
    )
