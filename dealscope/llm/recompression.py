"""Recompression (Jeż, 2015): iteratively merge a word sequence into longer symbols.

Each round merges every run of one symbol, then partitions the symbols into left and right sets and merges every
left-right pair. Symbol ids and sides are derived from content hashes, so all tasks assign the same ids without a
shared dictionary, and equal substrings get the same symbols except near their ends.

Each symbol also tracks its *support*, the span of words that determines it: wherever those words occur, the same
symbol is produced regardless of the surrounding context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dealscope.llm.batches import combine, concat_ranges, run_offsets
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


class Symbols(NamedTuple):
    """Symbol ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``, and its support spans ``low[i]`` to ``high[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(words: np.ndarray, rounds: int) -> Symbols:
    """Compress word hashes into symbols for the given number of rounds. Supports may extend beyond the sequence."""
    bounds = np.arange(len(words) + 1)
    symbols = Symbols(words, bounds, bounds[:-1], bounds[1:])
    for round_number in range(rounds if len(words) else 0):
        symbols = _compress_pairs(_compress_runs(symbols, words), round_number)
    return symbols


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Merge each run of equal symbols into one symbol.

    A run's support covers its members' supports plus enough context to show that its neighbours differ, usually one
    word on each side.
    """
    offsets = run_offsets(symbols.names)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    bounds = symbols.bounds[offsets]
    ids = symbols.names[starts]
    low = symbols.low[starts]
    high = symbols.high[starts]
    long_runs = np.flatnonzero(lengths > 1)
    ids[long_runs] = combine(ids[long_runs], lengths[long_runs])
    members = concat_ranges(starts[long_runs], lengths[long_runs])
    run_indices = np.repeat(long_runs, lengths[long_runs])
    np.minimum.at(low, run_indices, symbols.low[members])
    np.maximum.at(high, run_indices, symbols.high[members])

    first_words = words[bounds[:-1]]
    last_words = words[bounds[1:] - 1]
    matches_prev = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    matches_next = np.flatnonzero(first_words[:-1] == first_words[1:])
    low = np.minimum(low, bounds[:-1] - 1)
    high = np.maximum(high, bounds[1:] + 1)
    for ambiguous, neighbours in (
        (matches_prev, offsets[matches_prev] - 1),
        (matches_next, offsets[matches_next + 1]),
    ):
        low[ambiguous] = np.minimum(low[ambiguous], symbols.low[neighbours])
        high[ambiguous] = np.maximum(high[ambiguous], symbols.high[neighbours])
    return Symbols(ids, bounds, low, high)


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol.

    Whether a symbol is paired depends only on itself and one neighbour: the next for a left symbol, the previous for
    a right symbol.
    """
    is_left = (symbols.names >> np.uint64(round_number) & np.uint64(1)).astype(bool)
    offsets = np.flatnonzero(
        np.concatenate([[True], ~(is_left[:-1] & ~is_left[1:]), [True]])
    )
    starts = offsets[:-1]
    ids = symbols.names[starts]
    pairs = np.flatnonzero(np.diff(offsets) == 2)
    ids[pairs] = combine(ids[pairs], symbols.names[starts[pairs] + 1])

    # Clipping is safe because the supports of the first and last symbols already extend beyond the sequence.
    neighbours = np.clip(starts + 2 * is_left[starts] - 1, 0, len(is_left) - 1)
    low = np.minimum(symbols.low[starts], symbols.low[neighbours])
    high = np.maximum(symbols.high[starts], symbols.high[neighbours])
    return Symbols(ids, symbols.bounds[offsets], low, high)
