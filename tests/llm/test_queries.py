"""End-to-end tests for the queries and the corpus pipeline on complete input directories."""

from __future__ import annotations

import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from dealscope.llm import queries, statements
from tests.llm import brute_force
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    sorted_rows,
    random_text,
)
from tests.support import (
    assert_results_equal,
    index_rows_by_key,
    read_rows,
    run_duckdb_sql,
)


def pairs(input_dir: str, table: str) -> list[tuple]:
    return [tuple(row.values())[:2] for row in read_rows(input_dir, table)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.repeated_words, statements.REPEATED_WORDS_SQL),
        (queries.near_copies, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact copies", "repeated words", "near copies"],
)
def test_query_matches_reference_sql(spark, medium, query, statement):
    assert_results_equal(
        query(spark, medium), run_duckdb_sql(statement, medium, ["documents"])
    )


def test_repeated_bytes_and_benchmark_overlap_match_brute_force(spark, small):
    docs = pairs(small, "documents")
    assert sorted_rows(queries.repeated_bytes(spark, small)) == sorted_rows(
        brute_force.repeated_bytes(docs)
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            brute_force.sha256(",".join(items).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in brute_force.benchmark_overlap(
            docs, pairs(small, "benchmark")
        )
    ]
    assert sorted_rows(
        queries.benchmark_overlap(spark, small).drop("longest_match")
    ) == sorted_rows(expected)


def test_language_model_trains_on_four_of_five_folds(spark, small):
    docs = pairs(small, "documents")
    scores_by_id = index_rows_by_key(queries.ngram_scores(spark, small), "doc_id")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    train_tokens = sum(len(brute_force.tokenize(text)) for _, text in train_docs)
    for doc_id, n_tokens, n_known, base_score in brute_force.unigram_scores(
        docs, train_docs
    ):
        expected = (
            doc_id,
            doc_id not in dict(train_docs),
            n_tokens,
            n_known,
            train_tokens,
            pytest.approx(base_score),
        )
        assert tuple(scores_by_id[doc_id].values())[:6] == expected
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in scores_by_id.values()
            if row["held_out"]
        )
        > 0
    )


def test_toxicity_classifier_is_accurate_on_held_out_fold(spark, medium):
    scores_by_id = index_rows_by_key(queries.toxicity_scores(spark, medium), "doc_id")
    held_out = [
        row
        for row in read_rows(medium, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert all(scores_by_id[row["doc_id"]]["held_out"] for row in held_out)
    assert sum(
        scores_by_id[row["doc_id"]]["predicted"] == row["toxic"] for row in held_out
    ) > 0.96 * len(held_out)


def test_outputs_cover_every_page_conversation_and_document(spark, small):
    assert (
        index_rows_by_key(queries.archived_pages(spark, small), "page_id").keys()
        == dict(pairs(small, "pages")).keys()
    )
    assert (
        index_rows_by_key(queries.formatted_chats(spark, small), "conv_id").keys()
        == dict(pairs(small, "conversations")).keys()
    )
    token_totals = (
        queries.packed_pieces(spark, small)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert {
        doc_id for doc_id, n_tokens, n_packed in token_totals if n_tokens == n_packed
    } == dict(pairs(small, "documents")).keys()


def write_input_tables(spark, input_dir: Path, rows, labels, benchmark_items) -> str:
    create_documents_df(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, store, monkeypatch):
    clean_rows = [(n, random_text(n, 100), "web") for n in range(100, 160)]
    # Synthetic toxic documents; the last one is unlabeled.
    toxic_rows = [
        (n, f"{random_text(n, 100)} stupid idiot stupid idiot", "web")
        for n in range(200, 221)
    ]
    benchmark_text = random_text("item", 20)
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, replace_random_words(clean_rows[1][1], 1, 1)),
        (302, f"{random_text(302, 200)} {benchmark_text}"),
    ]
    labels = [(n, int(n >= 200)) for n, _, _ in clean_rows + toxic_rows[:-1]]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        clean_rows + toxic_rows + injected_rows + edge_case_documents(),
        labels,
        [(1, benchmark_text), (2, None)],
    )
    dropped_ids_by_stage = {
        "toxicity": list(range(200, 221)),
        "exact_dedup": [300, 1, 2, None, 4, 9, 10, None, 14],
        "near_dedup": [301, 12, 20],
        "decontamination": [302],
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    packed_df = corpus_pipeline.run(spark, input_dir, store, "first")
    assert set(checkpoint_dir.glob("*/*")) == existing_checkpoints

    docs = queries.read(spark, input_dir, "documents")
    for stage, expected in dropped_ids_by_stage.items():
        previous_docs = docs
        docs = store.table(corpus_pipeline.LAYER, stage).read()
        assert (
            docs.dtypes == previous_docs.dtypes
            and docs.exceptAll(previous_docs).isEmpty()
        )
        assert sorted_rows(
            previous_docs.exceptAll(docs).select("doc_id")
        ) == sorted_rows(zip(expected)), stage
    assert sorted_rows(packed_df.filter("start = 0").select("doc_id")) == sorted_rows(
        docs.select("doc_id")
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(stage, None) for stage, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, input_dir, store, "first").count()
        == packed_df.count()
    ), "finished stages stay done"


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
