"""Tests for near-duplicate detection, compared with all-pairs Jaccard similarity."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealscope.llm.batches import mix64
from dealscope.llm.components import connected_components
from dealscope.llm.missed_links import missed_links
from dealscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from dealscope.llm.shingles import Similarity, minhash_permutations, minhash_signatures
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    sorted_rows,
    random_text,
)


def get_near_duplicate_components(spark, rows) -> list[tuple]:
    return sorted_rows(
        find_near_duplicates(create_documents_df(spark, rows)).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


def test_minhash_estimates_jaccard_and_bands_collide_independently():
    values = mix64(np.arange(1, 400_001, dtype=np.uint64)).reshape(1000, 400)
    permutations = minhash_permutations(seed=1, coordinates=160)
    matches = minhash_signatures(
        list(values[:, :350]), *permutations
    ) == minhash_signatures(list(values[:, 50:]), *permutations)
    band_matches = matches.reshape(1000, 40, 4).all(axis=2).sum(axis=1)
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert (band_matches.mean(), band_matches.var()) == pytest.approx(
        (40 * 0.75**4, 40 * 0.75**4 * (1 - 0.75**4)), rel=0.15
    )


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    words = random_text("limit", 104, 10**6).split()
    chain = random_text("chain", 160, 10**6).split()
    rows = edge_case_documents() + [
        (100, " ".join(words)),
        (101, " ".join(words[:79])),
        (102, " ".join(words[26:])),
    ]
    rows += [
        (210 - step, " ".join(chain[10 * step : 10 * step + 100])) for step in range(7)
    ]
    actual = get_near_duplicate_components(spark, rows)
    assert actual == sorted_rows(brute_force.near_copies(rows))
    assert {(101, 75, 100), (102, 74, 102), (210, 96, 204), (2, 0, 2)} <= set(actual)


def make_near_duplicate_and_boilerplate_docs() -> list[tuple]:
    """Build variants above and below the similarity threshold, edits of those, and texts sharing only boilerplate."""
    original = random_text("original", 150)
    boilerplate = random_text("boilerplate", 100)
    texts = [replace_random_words(original, n, 1 + n % 7) for n in range(120)]
    texts += [
        replace_random_words(text, f"again{n}", 2) for n, text in enumerate(texts[::3])
    ]
    texts += [f"{boilerplate} {random_text(n, 12 + n % 20)}" for n in range(100)]
    return list(enumerate(Random(1).sample(texts, len(texts))))


def test_large_lsh_buckets_do_not_miss_duplicates(spark, scattered):
    rows = make_near_duplicate_and_boilerplate_docs()
    assert get_near_duplicate_components(spark, rows) == sorted_rows(
        brute_force.near_copies(rows)
    )


def test_exact_join_alone_finds_all_components_with_small_blocks(spark):
    rows = make_near_duplicate_and_boilerplate_docs()
    expected = brute_force.near_copies(make_near_duplicate_and_boilerplate_docs())
    nodes = [
        (node, node, n_shingles, text.encode())
        for (node, text), (_, n_shingles, _) in zip(rows, expected)
    ]
    texts_df = spark.createDataFrame(
        nodes, "node long, component long, n_shingles long, text binary"
    )
    component_by_node = dict(
        connected_components(
            missed_links(texts_df, Similarity(), block_texts=16)
        ).collect()
    )
    component_pairs = {
        (component_by_node.get(node, node), component)
        for node, _, component in expected
    }
    assert (
        len(component_pairs)
        == len(dict(component_pairs))
        == len({component for _, component in component_pairs})
    )


def test_connected_components_handles_path_and_star_graphs_across_small_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -1)]
    )
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    components_df = (
        connected_components(edges_df, edges_per_task=300)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert set(components_df.select("min(node)", "count(1)").collect()) == {
        (0, 601),
        (1000, 400),
        (-1, 1),
    }


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = random_text(1, 100)
    docs = create_documents_df(
        spark,
        [
            (3, text),
            *[(2, replace_random_words(text, 1, 1))] * 2,
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted_rows(
        deduped_df.select("doc_id")
    ) == [(2,), (4,), (5,)]


def test_empty_input(spark):
    assert get_near_duplicate_components(spark, []) == []
