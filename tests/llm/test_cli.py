"""End-to-end CLI tests for the corpus jobs, using synthetic tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dealscope.llm.cli import main
from dealscope.llm.language_model import fit_ngram_model
from dealscope.llm.warc import read_warc
from tests.llm.support import replace_random_words, sorted_rows, random_text

PASSAGE = random_text("passage", 60)


@pytest.fixture
def table(tmp_path):
    """Provide a function that writes columns to a Parquet table and returns its path."""

    def write_table(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def corpus(table):
    return lambda *texts: table(
        "docs",
        doc_id=list(range(len(texts))),
        text=list(texts),
        source=["web"] * len(texts),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job and returns its output path, which is named after the job."""

    def run_job(name: str, *args: str) -> str:
        main([name, *args, str(tmp_path / name)])
        return str(tmp_path / name)

    return run_job


def column(path: str, name: str, by: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(by)[name].to_pylist()


def test_saved_classifier_filters_toxic_documents(run, corpus, table):
    # Add synthetic toxic text to every fourth document.
    docs_path = corpus(
        *(random_text(n, 30, 100) + " stupid idiot" * (n % 4 == 0) for n in range(80))
    )
    labels_path = table(
        "labels", doc_id=list(range(60)), toxic=[int(n % 4 == 0) for n in range(60)]
    )
    filtered_path = run(
        "drop-toxic", docs_path, run("train-toxicity", docs_path, labels_path)
    )
    assert column(filtered_path, "doc_id") == [n for n in range(80) if n % 4]


def test_saved_language_model_matches_fitted_model_scores(spark, run, corpus):
    docs_path = corpus(PASSAGE, random_text(1, 40), None)
    scores_path = run(
        "score-ngrams", docs_path, run("train-ngrams", "--order", "3", docs_path)
    )
    expected_df = fit_ngram_model(spark.read.parquet(docs_path), 3).score(
        spark.read.parquet(docs_path)
    )
    assert sorted_rows(
        spark.read.parquet(scores_path).drop("perplexity")
    ) == sorted_rows(expected_df)
    assert min(column(scores_path, "perplexity")) > 1


def test_cleaning_jobs_can_be_chained(run, corpus, table):
    unique_text = random_text("own", 70)
    benchmark_text = random_text("item", 12)
    docs_path = corpus(
        PASSAGE,
        PASSAGE,
        replace_random_words(PASSAGE, 1, 1),
        f"{unique_text} {PASSAGE}",
        benchmark_text,
        "=" * 300,
    )
    for job in ("dedup-exact", "dedup-near", "dedup-words", "dedup-bytes"):
        docs_path = run(job, docs_path)
    docs_path = run(
        "remove-leaks",
        docs_path,
        table("benchmark", item_id=[1], text=[benchmark_text]),
    )
    assert dict(zip(column(docs_path, "doc_id"), column(docs_path, "text"))) == {
        0: PASSAGE,
        3: unique_text,
        5: "",
    }
    packed_path = run(
        "pack", "--window", "64", "--weights", '{"web": 1, "*": 1}', docs_path
    )
    assert set(column(packed_path, "n_tokens", by="sequence_id")[:-1]) == {64}


def test_pages_round_trip_through_warc_export_and_import(spark, run, table, tmp_path):
    source_path = str(tmp_path / "first")
    target_path = str(tmp_path / "second")
    main(
        [
            "archive-pages",
            table("pages", page_id=[1], url=["http://a.example/"], html=["<p>"]),
            source_path,
            "may",
        ]
    )
    warc_path = run("export-warc", "--crawl", "may", source_path)
    main(["import-warc", warc_path, target_path, "copy"])
    main(["export-warc", target_path, str(tmp_path / "again")])
    [record] = read_warc(spark, str(tmp_path / "again")).collect()
    assert record == read_warc(spark, warc_path).first() and record.payload == b"<p>"


def test_rejects_existing_output_path(run, table):
    turns_path = table(
        "turns",
        conv_id=[1, 1],
        turn=[0, 1],
        role=["user", "assistant"],
        text=["Hi", "Hello"],
    )
    assert column(run("format-chats", turns_path), "roles", by="conv_id") == [
        ["user", "assistant"]
    ]
    with pytest.raises(SystemExit):
        run("format-chats", turns_path)
