"""Tests that tree-merge deduplication finds the same groups as direct text comparison."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, xxhash64

from dealscope.llm import exact_dedup
from dealscope.llm.exact_dedup import DigestCollision, drop_duplicates, find_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)


def test_edge_case_documents_match_brute_force(spark):
    rows = edge_case_documents()
    assert sorted_rows(
        find_duplicates(create_documents_df(spark, rows)).drop("doc_key")
    ) == sorted_rows(brute_force.find_exact_duplicates(rows))


@pytest.mark.parametrize(("fan_in", "rounds", "run_length"), [(2, 5, 7), (5, 1, 1000)])
def test_tree_merge_handles_skewed_duplicate_group(
    spark, scattered, fan_in, rounds, run_length
):
    rows = [(n, random_text(n % 3 and n % 200, 5) + " " * (n % 4)) for n in range(1500)]
    duplicates_df = find_duplicates(
        create_documents_df(spark, rows),
        fan_in,
        rounds,
        run_length,
        compare_texts=False,
    )
    assert sorted_rows(duplicates_df.drop("doc_key")) == sorted_rows(
        brute_force.find_exact_duplicates(rows)
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    rows = edge_case_documents()
    docs = create_documents_df(spark, rows)
    deduped_df = drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id")) == sorted_rows(
        row[:1] for row in brute_force.find_exact_duplicates(rows) if row[3]
    )


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (3, " b")])
    constant_digest = lit(bytes(32)).alias("digest")
    monkeypatch.setattr(
        exact_dedup,
        "_fingerprints",
        lambda text: [constant_digest, xxhash64(text).alias("witness")],
    )
    assert sorted_rows(find_duplicates(docs).select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]
    monkeypatch.setattr(
        exact_dedup,
        "_fingerprints",
        lambda text: [constant_digest, lit(0).alias("witness")],
    )
    with pytest.raises(DigestCollision):
        find_duplicates(docs)


def test_empty_input(spark):
    assert find_duplicates(create_documents_df(spark, [])).count() == 0
