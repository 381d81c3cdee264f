"""Queries that run the corpus operators with production settings on the tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dealscope.llm.archive import Archive, page_index
from dealscope.llm.chat import format_conversations
from dealscope.llm.decontamination import find_contamination
from dealscope.llm.exact_dedup import find_duplicates
from dealscope.llm.language_model import fit_ngram_model
from dealscope.llm.near_dedup import find_near_duplicates
from dealscope.llm.packing import pack_documents
from dealscope.llm.substring_dedup import remove_repeated_words
from dealscope.llm.suffix_dedup import remove_repeated_bytes
from dealscope.llm.toxicity import fit_toxicity
from dealscope.llm.warc import read_warc, write_warc
from dealscope.sources.inputs import table_path
from dealscope.sources.scratch import new_folder

# Documents are split into five folds, and each model holds one of them out.
FOLD = "crc32(CAST(doc_id AS STRING)) % 5"
TOXICITY_HOLDOUT = f"{FOLD} <=> 0"
NGRAM_HOLDOUT = f"{FOLD} <=> 1"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold."""
    docs = read(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read(spark, sf_dir, "labels").filter(f"NOT ({TOXICITY_HOLDOUT})")
    )
    return model.score(docs).selectExpr(
        "doc_id", f"{TOXICITY_HOLDOUT} AS held_out", "score", "predicted"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_duplicates(read(spark, sf_dir, "documents")).drop("doc_key")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the pages in a content-addressed archive, export it as WARC files, and index the exported pages."""
    folder = new_folder(spark, "archive")
    archive = Archive(spark, (folder / "store").uri)
    warc_uri = (folder / "warc").uri
    archive.store_pages(read(spark, sf_dir, "pages"))
    write_warc(archive.records(), warc_uri)
    return page_index(read_warc(spark, warc_uri))


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing word 13-grams that occur in an earlier document."""
    return remove_repeated_words(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read(spark, sf_dir, "documents")).drop("doc_key")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: the amount of overlap and the items matched."""
    return find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, and report the repairs that made its roles valid."""
    return format_conversations(read(spark, sf_dir, "conversations"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pieces of packed 2048-token sequences that each match the source mixture of the corpus."""
    return pack_documents(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on four of the five folds."""
    docs = read(spark, sf_dir, "documents")
    model = fit_ngram_model(docs.filter(f"NOT ({NGRAM_HOLDOUT})"))
    return model.score(docs).select(
        "doc_id",
        expr(NGRAM_HOLDOUT).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
