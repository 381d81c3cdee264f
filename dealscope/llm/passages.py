"""Find exact duplicate windows of text without shuffling every window.

Each window gets an *anchor*, a hash that depends only on the window's content and is usually shared by adjacent
windows. A run of windows with one anchor is a *passage*. Equal windows therefore lie in passages with equal anchors,
wherever they are in the corpus. The search has four steps:

1. Count the anchors. A passage whose anchor occurs once cannot repeat, which filters out most of the text.
2. Deduplicate identical passages, so boilerplate in a billion documents becomes one row.
3. Split the passages of skewed anchors again, using longer anchors. The last level anchors on the whole window, so
   the number of passages per anchor in any task is bounded.
4. Compare the windows of each anchor's passages by content, and map the repeats back to the documents.

An :class:`AnchorStrategy` supplies the anchors and the comparison. Hashes are used only to route data, never to
decide that windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealscope.llm.batches import (
    concat_ranges,
    rebatch_by_bytes,
    run_offsets,
    align_batches_to_groups,
)
from dealscope.llm.tables import materialize, staged
from dealscope.operators.frames import summarise
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_PASSAGE_WINDOWS = 512
MAX_PASSAGES_PER_ANCHOR = 1024


class Passages(NamedTuple):
    """Parallel arrays of each passage's source row, first window position, anchor and byte range in ``data``."""

    rows: np.ndarray
    positions: np.ndarray
    anchors: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    data: bytes


class AnchorStrategy(Protocol):
    """Interface for anchoring and comparing windows. Positions are byte or word offsets, depending on the strategy."""

    levels: int

    def sightings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and first-level anchors. Any relevant repeat's anchor appears at least twice overall."""

    def passages(self, texts: pa.Array, level: int) -> Iterator[Passages]:
        """Yield passages that cover each window of ``texts`` exactly once."""

    def name_windows(
        self, bodies: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's row, position and id, in order. Windows share an id if and only if they are equal."""


def passage_windows(
    rows: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last window index of each passage, given the row and anchor of every window."""
    offsets = run_offsets(rows, anchors)
    passages_per_run = -(-np.diff(offsets) // MAX_PASSAGE_WINDOWS)
    starts = np.repeat(
        offsets[:-1], passages_per_run
    ) + MAX_PASSAGE_WINDOWS * concat_ranges(0, passages_per_run)
    return (
        starts,
        np.minimum(
            starts + MAX_PASSAGE_WINDOWS, np.repeat(offsets[1:], passages_per_run)
        )
        - 1,
    )


@staged
def repeated_windows(
    texts: DataFrame, method: AnchorStrategy, keep_first: bool, max_passages: int
) -> DataFrame:
    """Return the runs of repeated ``windows`` (``first`` and ``last`` position) for each ``doc_key`` that has any.

    With ``keep_first``, a window counts only if it also occurs under a smaller ``doc_id``; null ids sort last.
    """
    rank_expr = f"coalesce(doc_id, {np.iinfo(np.int64).max})" if keep_first else "0L"
    docs = texts.selectExpr(
        "xxhash64(doc_key) AS holder", "doc_key", f"{rank_expr} AS rank", "text AS body"
    )
    candidates = docs.join(_shared_anchors(docs, method), "holder").drop("holder")
    occurrences = _split_into_passages(candidates, method, level=0).selectExpr(
        "*", "1L AS copies"
    )
    repeats = _locate_repeats(
        occurrences, _repeats(occurrences, method, 0, max_passages)
    )
    if keep_first:
        repeats = repeats.filter("earliest < rank")
    return summarise(repeats, "doc_key", windows="collect_set(struct(first, last))")


@staged
def _shared_anchors(wholes: DataFrame, method: AnchorStrategy) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus.

    An anchor that repeats within a batch is already known to be shared. One occurrence stays unsalted to match other
    batches, and the rest are salted so that a frequent anchor does not cause partition skew.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "body"):
            rows, anchors = method.sightings(batch["body"])
            order = np.argsort(anchors)
            anchors = anchors[order].view(np.int64)
            doc_hashes = batch["holder"].to_numpy()[rows[order]]
            offsets = run_offsets(anchors)
            salts = doc_hashes.copy()
            salts[offsets[:-1]] = 0
            repeats_in_batch = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "salt": salts,
                    "holder": doc_hashes,
                    "known": repeats_in_batch,
                }
            )

    occurrences = wholes.select("holder", "body").mapInArrow(
        extract_anchors, "anchor long, salt long, holder long, known boolean"
    )
    counted = occurrences.selectExpr(
        "*", "count(*) OVER (PARTITION BY anchor, salt) AS met"
    )
    return summarise(
        counted.filter("known OR met > 1"), "holder", wanted="collect_set(anchor)"
    )


def _split_into_passages(
    wholes: DataFrame, method: AnchorStrategy, level: int
) -> DataFrame:
    """Split each ``body`` into passage rows with ``start``, ``anchor``, ``body`` and ``check``, a hash of the body.

    If the input has a ``wanted`` column, keep only passages with those anchors.
    """
    passthrough_columns = [
        name for name in wholes.columns if name not in ("body", "wanted")
    ]

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "body"):
            for rows, positions, anchors, starts, ends, data in method.passages(
                batch["body"], level
            ):
                selected = slice(None)
                if "wanted" in batch.schema.names:
                    selected = pc.is_in(
                        anchors.view(np.int64), batch["wanted"].flatten()
                    ).to_numpy(False)
                bodies = [
                    data[start:end]
                    for start, end in zip(
                        starts[selected].tolist(), ends[selected].tolist()
                    )
                ]
                yield pa.record_batch(
                    {
                        name: batch[name].take(rows[selected])
                        for name in passthrough_columns
                    }
                    | {
                        "start": positions[selected].astype(np.int32),
                        "anchor": anchors[selected].view(np.int64),
                    }
                    | {"body": pa.array(bodies, pa.binary())}
                )

    schema = f"{wholes.select(*passthrough_columns).schema.toDDL()}, start int, anchor long, body binary"
    return materialize(
        wholes.mapInArrow(split_batches, schema).selectExpr(
            "*", "xxhash64(body) AS check"
        ),
        "places",
    )


def _locate_repeats(places: DataFrame, repeats: DataFrame) -> DataFrame:
    """Join repeats to every occurrence of their passage, and make their positions relative to the parent text."""
    joined = places.drop("body").join(repeats, ["anchor", "check"])
    return joined.withColumns(
        {bound: joined["start"] + joined[bound] for bound in ("first", "last")}
    )


@staged
def _repeats(
    places: DataFrame, method: AnchorStrategy, level: int, max_passages: int
) -> DataFrame:
    """Return each distinct passage's runs of repeated windows, with the ``earliest`` rank at which each run occurs."""
    deduplicated = summarise(
        places, "anchor", "body", copies="sum(copies)", rank="min(rank)"
    )
    passages = materialize(deduplicated, "passages").selectExpr(
        "*", "xxhash64(body) AS check"
    )
    if level == method.levels - 1:
        return _compare_passages(passages, method)
    skewed_anchors = materialize(
        passages.groupBy("anchor")
        .count()
        .filter(f"count > {max_passages}")
        .drop("count"),
        "crowded",
    )
    if skewed_anchors.isEmpty():
        return _compare_passages(passages, method)

    skewed = passages.join(skewed_anchors, "anchor", "left_semi")
    subpassages = _split_into_passages(
        skewed.selectExpr("struct(anchor, check) AS whole", "copies", "rank", "body"),
        method,
        level + 1,
    )
    skewed_repeats = _locate_repeats(
        subpassages, _repeats(subpassages, method, level + 1, max_passages)
    )
    unskewed_repeats = _compare_passages(
        passages.join(skewed_anchors, "anchor", "left_anti"), method
    )
    return unskewed_repeats.unionByName(
        skewed_repeats.select("whole.*", "first", "last", "earliest")
    )


def _compare_passages(passages: DataFrame, method: AnchorStrategy) -> DataFrame:
    def compare_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            rebatch_by_bytes(batches, "body"), "anchor"
        ):
            rows, positions, window_ids = method.name_windows(batch["body"])
            counts = np.bincount(window_ids, batch["copies"].to_numpy()[rows])
            min_ranks = np.full(len(counts), np.iinfo(np.int64).max)
            np.minimum.at(min_ranks, window_ids, batch["rank"].to_numpy()[rows])

            repeated = np.flatnonzero(counts[window_ids] > 1)
            offsets = run_offsets(
                rows[repeated],
                repeated - np.arange(len(repeated)),
                min_ranks[window_ids[repeated]],
            )
            run_starts, run_ends = repeated[offsets[:-1]], repeated[offsets[1:] - 1]
            yield pa.record_batch(
                {
                    name: batch[name].take(rows[run_starts])
                    for name in ("anchor", "check")
                }
                | {
                    "first": positions[run_starts].astype(np.int32),
                    "last": positions[run_ends].astype(np.int32),
                }
                | {"earliest": min_ranks[window_ids[run_starts]]}
            )

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        compare_windows, "anchor long, check long, first int, last int, earliest long"
    )
