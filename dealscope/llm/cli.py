"""Command-line jobs for the corpus operators. Each reads Parquet tables and writes its output to a new directory."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from dealscope.llm.archive import UNDATED, Archive
from dealscope.llm.chat import format_conversations
from dealscope.llm.decontamination import Limits, decontaminate
from dealscope.llm.exact_dedup import drop_duplicates
from dealscope.llm.language_model import NgramModel, fit_ngram_model
from dealscope.llm.near_dedup import drop_near_duplicates
from dealscope.llm.packing import Packing, assemble_sequences, pack_documents
from dealscope.llm.shingles import Similarity
from dealscope.llm.substring_dedup import strip_repeated_words
from dealscope.llm.suffix_dedup import strip_repeated_bytes
from dealscope.llm.tables import write_table
from dealscope.llm.toxicity import THRESHOLD, ToxicityModel, Training, fit_toxicity
from dealscope.llm.warc import read_warc, write_warc
from dealscope.session import build_session
from dealscope.sources.files import Location
from dealscope.sources.scratch import working_space

SOURCE_WILDCARD = "*"


def train_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    target: str,
    max_labels: int = Training.max_labels,
) -> None:
    """Fit the toxicity classifier and save it as a JSON file."""
    model = fit_toxicity(
        spark.read.parquet(documents), spark.read.parquet(labels), Training(max_labels)
    )
    Location(spark, target).create_json(asdict(model))


def drop_toxic(
    spark: SparkSession,
    documents: str,
    model: str,
    target: str,
    threshold: float = THRESHOLD,
) -> None:
    """Keep the documents that a saved toxicity classifier scores below the threshold."""
    classifier = ToxicityModel(**Location(spark, model).read_json())
    write_table(classifier.drop_toxic(spark.read.parquet(documents), threshold), target)


def dedup_exact(spark: SparkSession, documents: str, target: str) -> None:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    write_table(drop_duplicates(spark.read.parquet(documents)), target)


def dedup_near(
    spark: SparkSession, documents: str, target: str, percent: int = Similarity.percent
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    write_table(
        drop_near_duplicates(
            spark.read.parquet(documents), Similarity(percent=percent)
        ),
        target,
    )


def dedup_bytes(
    spark: SparkSession, documents: str, target: str, min_bytes: int = 200
) -> None:
    """Remove long repeated byte sequences from the documents."""
    write_table(strip_repeated_bytes(spark.read.parquet(documents), min_bytes), target)


def dedup_words(
    spark: SparkSession, documents: str, target: str, window: int = 13
) -> None:
    """Remove word sequences that already appear in an earlier document."""
    write_table(strip_repeated_words(spark.read.parquet(documents), window), target)


def remove_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    target: str,
    window: int = 10,
    max_hit_share: float = 0.5,
) -> None:
    """Remove passages that match benchmark items, and drop heavily contaminated documents."""
    docs = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    write_table(
        decontaminate(docs, benchmark_df, max_hit_share, Limits(window)), target
    )


def train_ngrams(
    spark: SparkSession, documents: str, target: str, order: int = 2
) -> None:
    """Fit an n-gram language model on all documents and save it."""
    fit_ngram_model(spark.read.parquet(documents), order).save(target)


def score_ngrams(spark: SparkSession, documents: str, model: str, target: str) -> None:
    """Write each document's log10 probability and perplexity under a saved language model."""
    scores_df = NgramModel.load(spark, model).score(spark.read.parquet(documents))
    write_table(
        scores_df.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity"), target
    )


def format_chats(spark: SparkSession, conversations: str, target: str) -> None:
    """Repair the roles of each conversation and render it as training text."""
    write_table(format_conversations(spark.read.parquet(conversations)), target)


def pack(
    spark: SparkSession,
    documents: str,
    target: str,
    window: int = Packing.window,
    weights: str = "{}",
    tokenizer: str = "",
) -> None:
    """Write packed token id sequences. Weights are JSON, e.g. {"books": 0.3, "*": 0.7}; * means all other sources."""
    source_weights = {
        None if source == SOURCE_WILDCARD else source: weight
        for source, weight in json.loads(weights).items()
    }
    chunks_df = pack_documents(
        spark.read.parquet(documents),
        Packing(window, weights=source_weights or None),
        tokenizer,
    )
    write_table(assemble_sequences(chunks_df, window), target)


def archive_pages(
    spark: SparkSession,
    pages: str,
    archive: str,
    crawl: str,
    captured_at: str = UNDATED,
) -> None:
    """Add a table of pages to an archive as one crawl."""
    Archive(spark, archive).store_pages(spark.read.parquet(pages), crawl, captured_at)


def import_warc(spark: SparkSession, files: str, archive: str, crawl: str) -> None:
    """Add a directory of gzipped WARC files to an archive as one crawl."""
    Archive(spark, archive).store_records(read_warc(spark, files), crawl)


def export_warc(
    spark: SparkSession, archive: str, target: str, crawl: str = ""
) -> None:
    """Export the records of one crawl, or of all crawls, as WARC files."""
    write_warc(Archive(spark, archive).records(crawl), target)


JOBS = (
    train_toxicity,
    drop_toxic,
    dedup_exact,
    dedup_near,
    dedup_bytes,
    dedup_words,
    remove_leaks,
    train_ngrams,
    score_ngrams,
    format_chats,
    pack,
    archive_pages,
    import_warc,
    export_warc,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, failing fast if its target already exists."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    if "target" in options and Location(spark, options["target"]).exists():
        parser.error(f"{options['target']} exists already")
    job = options.pop("job")
    with working_space(spark):
        job(spark, **options)


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters with defaults become options of the default's type."""
    parser = argparse.ArgumentParser(
        prog="python -m dealscope.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if (default := parameter.default) is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)r",
                )
    return parser
