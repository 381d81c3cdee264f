"""Vectorised tokenisation of text batches, with hashing and id assignment for words and n-grams."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dealscope.llm.batches import (
    GOLDEN_RATIO_64,
    combine,
    concat_texts,
    mix64,
    byte_sort_keys,
    lengths_to_offsets,
    concat_ranges,
)
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


def build_byte_mask_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_mask_table(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = build_byte_mask_table(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """A tokenised batch: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``offsets[t]``."""

    data: bytes
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across batches."""
        view = byte_sort_keys(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                view[positions].astype(np.uint64)
                >> (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            np.repeat(self.starts[long_words], n_tail_chunks) + chunk_offsets,
            np.repeat(lengths[long_words], n_tail_chunks) - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            combine(tail_hashes, chunk_offsets), lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return combine(hashes, lengths)


def split_words(
    texts: pa.Array, mask_table: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of the bytes set in ``mask_table``, lowercasing ASCII letters if ``lower``."""
    data, offsets = concat_texts(texts)
    in_word = np.frombuffer(data.translate(mask_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data.lower() if lower else data,
        in_word,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every sliding window that fits within a single text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` word hashes starting at each position, zero-padding past the last word."""
    result = hashes.copy()
    for shift in range(1, window_size):
        result *= GOLDEN_RATIO_64
        result[:-shift] += hashes[shift:]
    return mix64(result)


def assign_window_ids(words: Words, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Assign ids to the windows at ``starts``. Two windows share an id if and only if their word sequences match."""
    if not len(starts):
        return np.zeros(0, np.int32)
    windows = sliding_window_view(
        words.strings().dictionary_encode().indices.to_numpy(), window_size
    )[starts]
    window_keys = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    return window_keys.dictionary_encode().indices.to_numpy()
