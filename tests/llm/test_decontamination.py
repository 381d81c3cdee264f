"""Tests for the suffix automaton and contamination detection against brute-force search, using synthetic benchmarks."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealscope.llm.automaton import SuffixAutomaton
from dealscope.llm.decontamination import Limits, decontaminate, find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)
from tests.support import get_physical_plan


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS found"
    )


def get_contamination_hits(spark, rows, items, limits=Limits()) -> list[tuple]:
    hits_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), limits
    )
    return sorted_rows(hits_df.select("doc_id", "n_words", "n_hit", "item_ids"))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=40))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton.of(items)
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text)] == expected_lengths
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


def test_edge_case_documents_and_items_match_brute_force(spark):
    passage = random_text("passage", 60).split()
    items = [
        (10, " ".join(passage[:25]).replace("w", "W")),
        (9, ", ".join(passage[20:45])),
        (9, "ha ha ha"),
        (2, "One!"),
        (None, " ".join(passage[50:])),
        (3, None),
        (4, " ?! "),
        (5, " ".join(passage[:9]) + " unseen"),
        (2, "One!"),
    ]
    assert get_contamination_hits(spark, edge_case_documents(), items) == sorted_rows(
        brute_force.benchmark_overlap(edge_case_documents(), items)
    )


@pytest.mark.parametrize(
    "limits", [Limits(6), Limits(6, 0.5), Limits(6, automaton_bytes=250)]
)
def test_overlapping_items_with_single_or_multiple_automata(spark, limits):
    items = [(n, random_text(f"item{n}", 3 + n % 11, 3)) for n in range(30)]
    rows = [(n, random_text(n, n, 4)) for n in range(120)]
    expected = brute_force.benchmark_overlap(
        rows, items, limits.window, limits.item_coverage
    )
    assert get_contamination_hits(spark, rows, items, limits) == sorted_rows(expected)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(
    spark, tmp_path
):
    benchmark_text = random_text("item", 12)
    clean_text = random_text("own", 30)
    rows = [
        (1, f"{clean_text} ({benchmark_text.replace(' ', ' - ')}). End"),
        (2, f"Answer: {benchmark_text}"),
        (3, clean_text),
        (4, None),
        (3, clean_text),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = create_benchmark_df(spark, [(1, benchmark_text)])
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, f"{clean_text} (). End"),
        (3, clean_text),
        (3, clean_text),
        (4, None),
    ]
    assert (
        "Exchange" not in get_physical_plan(cleaned_df)
        and get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    )
    assert sorted_rows(
        decontaminate(docs_df, benchmark_df, max_hit_share=0).select("doc_id")
    ) == [(3,), (3,), (4,)]
    assert (
        find_contamination(docs_df, benchmark_df)
        .filter("doc_id = 1")
        .first()
        .longest_match
        == 12
    )


def test_empty_tables(spark):
    assert get_contamination_hits(spark, [(1, "some words")], []) == [(1, 2, 0, [])]
    assert get_contamination_hits(spark, [], [(1, "some words")]) == []
