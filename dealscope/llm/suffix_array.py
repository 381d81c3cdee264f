"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays."""

from __future__ import annotations

import numpy as np

from dealscope.llm.batches import byte_sort_keys, concat_ranges
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

BYTE_VALUES = 256
POWERS_OF_256 = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They are placed at the ends of their
    first-byte buckets, and one scan over the buckets then induces the order of the remaining L-type suffixes.
    """
    text = np.frombuffer(data, np.uint8)
    suffix_array = np.empty(len(text), np.int64)
    if not data:
        return suffix_array
    is_s_type = _s_type_mask(text)
    s_suffixes = _radix_sort(data, np.flatnonzero(is_s_type), depth)

    sizes = np.bincount(text, minlength=BYTE_VALUES)
    s_sizes = np.bincount(text[s_suffixes], minlength=BYTE_VALUES)
    ends = np.cumsum(sizes)
    suffix_array[concat_ranges(ends - s_sizes, s_sizes)] = s_suffixes
    next_free = ends - sizes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(sorted_suffixes: np.ndarray) -> None:
        predecessors = sorted_suffixes[follows_l_type[sorted_suffixes]] - 1
        buckets = text[predecessors]
        counts = np.bincount(buckets, minlength=BYTE_VALUES)
        suffix_array[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(buckets, kind="stable")
        ]
        next_free[:] += counts

    induce(np.array([len(text)]))
    for bucket in np.flatnonzero(sizes):
        scan_start = ends[bucket] - sizes[bucket]
        # A run of identical bytes keeps appending to the bucket being scanned.
        while scan_start < (scan_end := next_free[bucket]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[scan_start : ends[bucket]])
    return suffix_array


def common_prefix_lengths(
    data: bytes, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each adjacent pair in ``suffix_array``, capped at ``depth`` bytes."""
    sort_keys = byte_sort_keys(data, depth)
    left, right = suffix_array[:-1], suffix_array[1:]
    limits = np.minimum(len(data) - np.maximum(left, right), depth)
    lengths = limits.copy()
    pending = np.arange(len(limits))
    for offset in range(0, depth, 8):
        diff_bits = sort_keys[offset:][left] ^ sort_keys[offset:][right]
        differs = diff_bits != 0
        lengths[pending[differs]] = (
            offset + 8 - np.searchsorted(POWERS_OF_256, diff_bits[differs], "right")
        )
        equal_idx = np.flatnonzero(~differs)
        pending = pending[equal_idx]
        left = left[equal_idx]
        right = right[equal_idx]
    return np.minimum(lengths, limits)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those where the first byte that differs from the leading byte is larger."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _radix_sort(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``suffixes`` with an MSD radix sort. Each pass breaks the remaining ties on the next few bytes."""
    sort_keys = byte_sort_keys(data, depth)
    slots = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(slots) and offset < depth:
        id_bytes = (int(group_ids[-1]).bit_length() + 7) // 8
        tied = suffixes[slots]
        keys = sort_keys[offset:][tied] >> np.uint64(
            8 * id_bytes
        ) | group_ids << np.uint64(64 - 8 * id_bytes)
        if np.any(keys[1:] < keys[:-1]):
            order = np.argsort(keys, kind="stable" if offset else "quicksort")
            suffixes[slots], keys = tied[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        offset += 8 - id_bytes
    return suffixes
