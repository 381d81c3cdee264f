"""Tests for recompression and word-level substring deduplication, compared with enumerating all windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dealscope.llm.batches import mix64
from dealscope.llm.recompression import recompress
from dealscope.llm.substring_dedup import (
    SymbolAnchorStrategy,
    strip_repeated_words,
    remove_repeated_words,
)
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40)


def get_digest_rows(cleaned_df) -> list[tuple]:
    return sorted_rows(
        cleaned_df.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256)")
    )


@settings(deadline=None, database=None, max_examples=500)
@example([], [1, 1, 1, 2, 1, 1, 2, 1, 1, 1, 1, 2, 1, 2, 1], [2], 2)
@given(
    SEQUENCES,
    st.lists(st.integers(1, 3), min_size=15, max_size=60),
    SEQUENCES,
    st.integers(1, 5),
)
def test_interior_symbols_are_independent_of_surrounding_context(
    prefix, substring, suffix, rounds
):
    def get_interior_symbols(left, right):
        symbols, bounds, low, high = recompress(
            mix64(np.array(left + substring + right, np.uint64)), rounds
        )
        is_interior = (low >= len(left)) & (high <= len(left) + len(substring))
        return [
            symbols[is_interior].tolist(),
            *(
                (offsets[is_interior] - len(left)).tolist()
                for offsets in (bounds[:-1], low, high)
            ),
        ]

    assert get_interior_symbols(prefix, suffix) == get_interior_symbols([], [])


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (13, 3), (8, 4), (18, 2)])
def test_identical_windows_get_same_anchor(window, vocabulary):
    texts = pa.array([random_text(window, 200_000, vocabulary).encode()])
    strategy = SymbolAnchorStrategy(window)
    [passages], (_, positions, window_keys) = strategy.passages(
        texts, 0
    ), strategy.name_windows(texts)
    anchors = passages.anchors[
        np.searchsorted(passages.positions, positions, "right") - 1
    ]
    assert (
        len(set(zip(window_keys.tolist(), anchors.tolist())))
        == len(set(window_keys.tolist()))
        < len(window_keys)
    )


def test_runs_compress_to_one_symbol_and_adjacent_windows_share_anchors():
    assert len(recompress(mix64(np.ones(1000, np.uint64)), 1).names) == 1
    [passages] = SymbolAnchorStrategy(13).passages(
        pa.array([random_text(1, 10_000).encode()]), 0
    )
    assert len(passages.anchors) < 3000


def test_edge_case_documents_match_brute_force(spark):
    rows = edge_case_documents()
    assert get_digest_rows(
        remove_repeated_words(create_documents_df(spark, rows))
    ) == sorted_rows(brute_force.repeated_words(rows))


def test_removes_13_word_repeat_from_later_document_only(spark):
    min_length_text = random_text("enough", 13)
    short_text = random_text("short", 12)
    rows = [
        (1, f"{min_length_text} a {min_length_text} {short_text}"),
        (2, f"b\t{min_length_text.replace(' ', '  ')}\nc {short_text}"),
    ]
    cleaned_df = remove_repeated_words(create_documents_df(spark, rows))
    assert sorted_rows(cleaned_df.select("doc_id", "n_removed", "kept_text")) == [
        (1, 0, rows[0][1]),
        (2, 13, f"b c {short_text}"),
    ]


@pytest.mark.parametrize(("window", "max_passages"), [(13, 3), (50, 1000), (1, 1000)])
def test_finds_all_repeats_with_frequent_words_and_passages(
    spark, scattered, window, max_passages
):
    rows = [
        (
            n,
            f"{random_text(n, 40, 2)} {random_text('hot', 60) if n % 3 else ''} {random_text(-n, 20, 300)}",
        )
        for n in range(200)
    ]
    cleaned_df = remove_repeated_words(
        create_documents_df(spark, rows), window, max_passages
    )
    assert get_digest_rows(cleaned_df) == sorted_rows(
        brute_force.repeated_words(rows, window)
    )


def test_empty_input(spark):
    assert remove_repeated_words(create_documents_df(spark, [])).collect() == []


def test_strip_repeated_words_preserves_columns_and_unaffected_texts(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a  b\nc", "web"),
            (2, "x a b c\ty", "news"),
            (3, None, None),
            (None, "a b c", "web"),
        ],
    )
    stripped_df = strip_repeated_words(docs, window=3)
    assert stripped_df.columns == docs.columns and sorted_rows(
        stripped_df.drop("text")
    ) == sorted_rows(docs.drop("text"))
    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: "a  b\nc",
        2: "x y",
        3: None,
        None: "",
    }
