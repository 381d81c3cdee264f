"""Brute-force reference implementations of the corpus operators.

Documents are (doc_id, text) pairs, and results are returned in input order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

Documents = Sequence[tuple[int | None, str | None]]


def raw(text: str | None) -> bytes:
    return (text or "").encode()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(length: int, spans: Sequence[tuple[int, int]]) -> list[bool]:
    mask = [False] * length
    for start, end in spans:
        mask[start:end] = [True] * (end - start)
    return mask


def find_exact_duplicates(docs: Documents) -> list[tuple]:
    """Group documents whose text is identical, ignoring whitespace.

    Return (doc_id, keep_id, group_size, kept, text_sha256) for each document.
    """
    groups = defaultdict(list)
    for index, (_, text) in enumerate(docs):
        groups[b"".join(raw(text).split())].append(index)
    result = {}
    for normalised, indices in groups.items():
        keep_index = min(
            indices,
            key=lambda index: (-len(docs[index][1] or ""), rank(docs[index][0])),
        )
        result |= {
            index: (
                docs[index][0],
                docs[keep_index][0],
                len(indices),
                index == keep_index,
                sha256(normalised),
            )
            for index in indices
        }
    return [result[index] for index in range(len(docs))]


def repeated_bytes(docs: Documents, width: int = 200) -> list[tuple]:
    """Remove every ``width``-byte window that occurs more than once in the corpus.

    Return (doc_id, n_bytes, n_removed, n_spans, kept_sha256) for each document.
    """
    counts = Counter(window for _, text in docs for window in windows(raw(text), width))
    result = []
    for doc_id, text in docs:
        data = raw(text)
        starts = [
            start
            for start, window in enumerate(windows(data, width))
            if counts[window] > 1
        ]
        mask = coverage_mask(len(data), [(start, start + width) for start in starts])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(is_duplicate for is_duplicate, _ in groupby(mask)),
                sha256(kept_bytes),
            )
        )
    return result


def repeated_words(docs: Documents, width: int = 13) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower ID.

    Return (doc_id, n_words, n_removed, kept_sha256) for each document.
    """
    min_rank_by_ngram: dict[tuple, float] = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0]), reverse=True):
        min_rank_by_ngram |= dict.fromkeys(
            windows(tuple(raw(text).split()), width), rank(doc_id)
        )
    result = []
    for doc_id, text in docs:
        words = tuple(raw(text).split())
        starts = [
            start
            for start, ngram in enumerate(windows(words, width))
            if min_rank_by_ngram[ngram] < rank(doc_id)
        ]
        mask = coverage_mask(len(words), [(start, start + width) for start in starts])
        kept_bytes = b" ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )
        result.append((doc_id, len(words), sum(mask), sha256(kept_bytes)))
    return result


def near_copies(
    docs: Documents, width: int = 5, min_jaccard_pct: int = 75
) -> list[tuple]:
    """Cluster near-duplicates into connected components by the Jaccard similarity of their shingles.

    Return (doc_id, n_shingles, component_id) for each document.
    """
    doc_words = [tuple(raw(text).lower().split()) for _, text in docs]
    shingle_sets = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in doc_words
    ]
    postings = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(index)
    components = [{index} for index in range(len(docs))]
    for i, j in {
        pair
        for indices in set(map(tuple, postings.values()))
        for pair in combinations(indices, 2)
    }:
        if j not in components[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= min_jaccard_pct * len(shingle_sets[i] | shingle_sets[j]):
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    return [
        (doc_id, len(shingles), min((docs[index][0] for index in component), key=rank))
        for (doc_id, _), shingles, component in zip(docs, shingle_sets, components)
    ]


def benchmark_overlap(
    docs: Documents, items: Documents, width: int = 10, coverage: float = 1.0
) -> list[tuple]:
    """Find the word n-grams that documents share with benchmark items.

    Return (doc_id, n_words, n_hit, item_ids) for each document.
    """

    def split_words(text: str | None) -> tuple:
        return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw(text).lower()))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for ngram in windows(words, min(width, math.ceil(coverage * len(words)))):
                ngram_index[ngram].add(item_id)
    result, sizes = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hits = [
            (start, ngram)
            for size in sizes
            for start, ngram in enumerate(windows(words, size))
            if ngram in ngram_index
        ]
        mask = coverage_mask(
            len(words), [(start, start + len(ngram)) for start, ngram in hits]
        )
        item_ids = {
            str(item_id)
            for _, ngram in hits
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        result.append((doc_id, len(words), sum(mask), sorted(item_ids)))
    return result


def tokenize(text: str | None) -> tuple:
    return (*raw(text).lower().split(), None)


def unigram_scores(docs: Documents, training_docs: Documents) -> list[tuple]:
    """Score documents with an additively smoothed unigram model.

    Return (doc_id, n_tokens, n_known, base_score) for each document.
    """
    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    result = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        result.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((count + 0.5) / total) for count in token_counts),
            )
        )
    return result


def ngram_scores(
    docs: Documents, training_docs: Documents, order: int, smoothing: float
) -> list[float]:
    """Return each document's log10 probability under the n-gram model, using exact counts."""
    counts = Counter(
        ngram
        for _, text in training_docs
        for length in range(1, order + 1)
        for ngram in windows(tokenize(text), length)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / total
        backoff_weight = smoothing * max(counts[ngram[:-1]], 1) ** 0.75
        return (counts[ngram] + backoff_weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_weight
        )

    tokenized_docs = (tokenize(text) for _, text in docs)
    return [
        sum(
            math.log10(probability(tokens[: end + 1][-order:]))
            for end in range(len(tokens))
        )
        for tokens in tokenized_docs
    ]
