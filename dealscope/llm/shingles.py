"""Word shingle sets for text similarity, and their circulant MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dealscope.llm.batches import distinct
from dealscope.llm.words import split_words, window_hashes
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

DIMENSION_BITS = 20
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words is a single shingle.
    """

    shingle_words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = split_words(texts, lower=True)
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingle_hashes = window_hashes(hashes, self.shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            if end - start < self.shingle_words:
                yield window_hashes(hashes[start:end], self.shingle_words)[:1]
            else:
                yield distinct(shingle_hashes[start : end - self.shingle_words + 1])

    def links(
        self, intersection_size: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def minhash_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the two circulant MinHash permutations. The second is extended cyclically so no shift wraps around."""
    rng = np.random.default_rng(seed)
    initial, circulant = (
        rng.permutation(1 << DIMENSION_BITS).astype(np.uint32) for _ in range(2)
    )
    return initial, np.concatenate([circulant, circulant[: coordinates - 1]])


def minhash_signatures(
    shingle_sets: list[np.ndarray], initial: np.ndarray, circulant: np.ndarray
) -> np.ndarray:
    """Compute circulant MinHash signatures (Li and Li, 2022), one row per hashed shingle set.

    The first permutation scatters a set over the dimensions. Coordinate ``k`` is then its minimum under the second
    permutation shifted by ``k``, so all coordinates of one shingle form a contiguous slice of that permutation.
    """
    shifted = sliding_window_view(circulant, len(circulant) - len(initial) + 1)
    signatures = np.full((len(shingle_sets), shifted.shape[1]), len(initial), np.uint32)
    for signature, hashes in zip(signatures, shingle_sets):
        dimensions = initial[(hashes >> np.uint64(64 - DIMENSION_BITS)).view(np.int64)]
        for start in range(0, len(dimensions), SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted[dimensions[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures
