"""Tests for Bloom filter counts and n-gram model scores, compared with exact counts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from dealscope.llm.batches import mix64
from dealscope.llm.bloom import BloomFilter, quantize_counts
from dealscope.llm.language_model import fit_ngram_model
from tests.llm import brute_force
from tests.llm.support import create_documents_df, edge_case_documents, sorted_rows


def round_rows(rows) -> list[tuple]:
    return sorted_rows(
        [round(value, 4) if isinstance(value, float) else value for value in row]
        for row in rows
    )


def generate_markov_text(seed: int, length: int = 200) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, words = Random(seed), [seed % 50]
    while len(words) < length:
        words.append((7 * words[-1] + rng.choice([1, 1, 1, 5, 5, 11])) % 50)
    return " ".join(map(str, words))


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = mix64(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.append(np.random.default_rng(1).zipf(2, 50_000), [0] * 50_000)
    bloom = BloomFilter.of(keys[counts > 0], counts[counts > 0])
    excess = bloom.levels(keys, np.full(len(keys), 64)) - quantize_counts(counts)
    assert excess.min() == 0 and np.mean(excess > 0) < 0.015
    assert (
        bloom.blocks.nbytes < 3 * 50_000
        and bloom.levels(keys, np.full(len(keys), 2)).max() == 2
    )


def test_broadcast_and_join_scoring_match_on_edge_case_documents(spark, configure):
    # Tiny row groups and input splits spread a bundle of texts across tasks.
    configure(
        {
            "parquet.block.row.count.limit": "3",
            "spark.sql.files.maxPartitionBytes": "20000",
        }
    )
    rows = edge_case_documents()
    model = fit_ngram_model(
        create_documents_df(spark, rows[:-4]), order=3, shard_ngrams=1000
    )
    scores = model.score(create_documents_df(spark, rows)).collect()
    assert round_rows(row[:4] for row in scores) == round_rows(
        brute_force.unigram_scores(rows, rows[:-4])
    )
    assert all(-np.inf < row.score < 0 for row in scores)
    join_scores_df = model.score(
        create_documents_df(spark, rows), broadcast_bytes=0, broadcast_words=40
    )
    assert round_rows(join_scores_df.collect()) == round_rows(scores)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_model_and_prefer_fluent_text(spark, order):
    train_rows = [(n, generate_markov_text(n)) for n in range(400)]
    fluent_text = generate_markov_text(1000)
    held_out = [
        (1, fluent_text),
        (2, " ".join(Random(1).sample(fluent_text.split(), 200))),
        (3, f"{fluent_text} unseen words"),
    ]
    model = fit_ngram_model(
        create_documents_df(spark, train_rows),
        order,
        smoothing=0.5,
        shard_ngrams=20_000,
    )
    scores = (
        model.score(create_documents_df(spark, held_out)).orderBy("doc_id").collect()
    )
    exact_scores = brute_force.ngram_scores(held_out, train_rows, order, 0.5)
    assert [row.score for row in scores] == pytest.approx(exact_scores, abs=0.06 * 200)
    assert (
        scores[0].score > scores[0].base_score / 2
        and scores[1].score < scores[1].base_score
    )
    assert model.train_tokens == 400 * 201


def test_empty_input(spark):
    model = fit_ngram_model(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert model.score(create_documents_df(spark, [(1, "new words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
