"""Tests for suffix sorting and byte-level deduplication, compared with sorting and counting all substrings."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealscope.llm.suffix_array import common_prefix_lengths, sort_suffixes
from dealscope.llm.suffix_dedup import strip_repeated_bytes, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)


def get_digest_rows(cleaned_df) -> list[tuple]:
    return sorted_rows(
        cleaned_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept_bytes, 256)"
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 30])).map(
        b"".join
    ),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    suffix_array = sort_suffixes(data, depth)
    assert sorted(suffix_array) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert list(common_prefix_lengths(data, suffix_array, depth)) == expected_lcp


def test_edge_case_documents_match_brute_force(spark):
    rows = edge_case_documents()
    assert get_digest_rows(
        remove_repeated_bytes(create_documents_df(spark, rows))
    ) == sorted_rows(brute_force.repeated_bytes(rows))


def test_repeats_require_200_bytes_and_cannot_span_documents(spark):
    min_length_text, short_text, split_text = (
        Random(seed).randbytes(100).hex() for seed in range(3)
    )
    texts = [
        f"é{min_length_text}.",
        f"ũ{min_length_text}!",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
        split_text[:100],
        split_text[100:],
        split_text,
    ]
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, list(enumerate(texts)), partitions=1)
    ).filter("n_removed > 0")
    assert sorted_rows(
        cleaned_df.selectExpr("doc_id", "inline(spans)", "kept_text")
    ) == [
        (0, 1, 202, "�."),
        (1, 1, 202, "�!"),
    ], "the two first letters end in the same byte"


@pytest.mark.parametrize(("min_bytes", "max_passages"), [(200, 4), (30, 2), (5, 1000)])
def test_splits_skewed_passage_group_without_missing_repeats(
    spark, scattered, min_bytes, max_passages
):
    hot_passage = random_text("hot", 70)
    rows = [
        (
            n,
            f"{random_text(n, 25, 4)} {hot_passage[n % 7 :] if n % 3 else ''} {random_text(-n, 25, 3)}",
        )
        for n in range(150)
    ]
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, rows), min_bytes, max_passages
    )
    assert get_digest_rows(cleaned_df) == sorted_rows(
        brute_force.repeated_bytes(rows, min_bytes)
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


def test_strip_repeated_bytes_preserves_columns_and_unaffected_texts(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "<repeated>", "web"),
            (2, "(repeated)", "books"),
            (3, None, None),
            (None, "é", "web"),
        ],
    )
    stripped_df = strip_repeated_bytes(docs, min_bytes=8)
    assert stripped_df.columns == docs.columns and sorted_rows(
        stripped_df.drop("text")
    ) == sorted_rows(docs.drop("text"))
    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: "<>",
        2: "()",
        3: None,
        None: "é",
    }
