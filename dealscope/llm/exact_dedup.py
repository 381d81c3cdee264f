"""Exact deduplication using a tree merge of sorted digest runs, implemented entirely in Spark SQL.

Documents are hashed into buckets (the ``lane`` column), and each bucket's digests are sorted into runs. The runs are
merged up a binomial tree of radix ``fan_in``: round ``r`` merges the buckets whose ids differ only in digit ``r``.
Every merge leaves one entry per distinct text, with the best-ranked document so far and the occurrence count.

The digest space is range-partitioned with one tree per range, so each run stays near ``run_length`` entries and the
roots are spread across the cluster. Even a text with a billion duplicates takes only one entry per bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from dealscope.llm.skew import salted_join
from dealscope.llm.tables import DOC_KEY, materialize, staged, exclude_documents
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join

WHITESPACE = " \t\n\x0b\x0c\r"


class DigestCollision(RuntimeError):
    """Raised when different contents have the same digest."""


def find_duplicates(
    docs: DataFrame,
    fan_in: int = 4,
    rounds: int = 3,
    run_length: int = 2048,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text
    without whitespace) and ``doc_key``. Each group keeps one canonical document: the one with the most code points,
    with ties broken by the smallest id.

    Entries merge only if a second, independent hash also matches. With ``compare_texts``, each duplicate is then
    compared byte by byte with the canonical text, and a mismatch raises :class:`DigestCollision`. This is the only
    step that moves text between executors.

    Null, empty and blank texts are treated as equal. Null ids rank last. Identical rows count as ordinary duplicates,
    so exactly one row per group is kept. Empty input produces an empty result.
    """
    if fan_in < 2 or rounds < 1 or run_length < 1:
        raise ValueError(
            "a merge tree needs a fan-in of at least 2, a round and room for an entry per run"
        )
    groups = _grouped(docs, fan_in, rounds, run_length)
    if compare_texts:
        _check_digest_collisions(docs, groups)
    return groups.selectExpr(
        "doc_key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "doc_key",
    )


def drop_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_duplicates` marks as kept, preserving all columns."""
    groups = find_duplicates(docs, **options)
    return exclude_documents(
        docs, summarise(groups, "doc_key", kept="any(kept)").filter("NOT kept")
    )


def _normalized_text() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)),
        WHITESPACE,
        coalesce("text", lit("")),
    )


def _fingerprints(text: Column) -> list[Column]:
    return [unhex(sha2(text, 256)).alias("digest"), xxhash64(text).alias("witness")]


@staged
def _grouped(docs: DataFrame, fan_in: int, rounds: int, run_length: int) -> DataFrame:
    normalized_df = docs.select(
        expr(DOC_KEY).alias("doc_key"),
        expr("char_length(coalesce(text, ''))").alias("code_points"),
        _normalized_text().alias("text"),
    )
    row_id = monotonically_increasing_id().alias("serial")
    digests_df = materialize(
        normalized_df.select(
            "doc_key", "code_points", row_id, *_fingerprints(col("text"))
        ),
        "digests",
    )

    runs_df = _leaf_runs(
        digests_df,
        lanes=fan_in**rounds,
        digest_ranges=digests_df.count() // run_length + 1,
    )
    for _ in range(rounds):
        runs_df = _merged(runs_df, fan_in)

    # Use inline_outer: with inline, the optimizer infers a filter that recomputes the last merge for every run entry.
    canonical_df = runs_df.selectExpr("inline_outer(run)")
    return lookup_join(digests_df, canonical_df, "digest", "witness").selectExpr(
        "doc_key",
        "best.doc_key AS keeper",
        "copies AS group_size",
        "serial = best.serial AS kept",
        "digest",
    )


def _leaf_runs(rows: DataFrame, lanes: int, digest_ranges: int) -> DataFrame:
    """Build one sorted run per bucket and digest range, keeping the best-ranked document for each distinct text."""
    entries_df = summarise(
        rows,
        f"pmod(xxhash64(doc_key), {lanes}) AS lane",
        "digest",
        "witness",
        best="min(struct(-code_points AS shortness, doc_key.doc_id IS NULL AS nameless, doc_key, serial))",
        copies="count(*)",
    )
    digest_prefix_expr = "CAST(conv(hex(substring(digest, 1, 4)), 16, 10) AS BIGINT)"
    return summarise(
        entries_df,
        f"shiftright({digest_prefix_expr} * {digest_ranges}, 32) AS digest_range",
        "lane",
        run="sort_array(collect_list(struct(digest, witness, best, copies)))",
    )


def _merged(runs_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge one level of the tree. Spark sorts structs with a natural merge sort, which exploits the presorted runs."""
    merged_df = summarise(
        runs_df,
        "digest_range",
        f"lane DIV {fan_in} AS lane",
        merged="sort_array(flatten(collect_list(run)))",
    )
    same_text_expr = "merged[i].digest = merged[i - 1].digest AND merged[i].witness = merged[i - 1].witness"
    boundaries_expr = f"filter(sequence(0, size(merged)), i -> if(i IN (0, size(merged)), true, NOT ({same_text_expr})))"
    group_size_expr = "aggregate(slice(merged, head + 1, edges[i + 1] - head), 0L, (total, entry) -> total + entry.copies)"
    canonical_expr = f"""struct(merged[head].digest AS digest, merged[head].witness AS witness,
                        merged[head].best AS best, {group_size_expr} AS copies)"""
    return merged_df.selectExpr("*", f"{boundaries_expr} AS edges").selectExpr(
        "digest_range",
        "lane",
        f"transform(slice(edges, 1, size(edges) - 1), (head, i) -> {canonical_expr}) AS run",
    )


def _check_digest_collisions(docs: DataFrame, groups: DataFrame) -> None:
    if collision := _differing_copies(docs, groups).first():
        raise DigestCollision(
            f"documents {collision.doc_id} and {collision.keep_id} differ but share their digests"
        )


@staged
def _differing_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    members_df = (
        groups.filter("group_size > 1")
        .select("doc_key", "keeper", "group_size")
        .distinct()
    )
    member_texts_df = lookup_join(
        docs.selectExpr(f"{DOC_KEY} AS doc_key", "text"),
        members_df,
        "doc_key",
        how="inner",
    )
    duplicates_df = materialize(
        member_texts_df.withColumn("text", _normalized_text()), "copies"
    )
    canonical_df = (
        duplicates_df.filter("doc_key = keeper")
        .selectExpr("keeper", "group_size", "text AS kept_text")
        .distinct()
    )
    pairs_df = salted_join(
        duplicates_df.filter("doc_key != keeper"), canonical_df, "keeper", "doc_key"
    )
    return pairs_df.filter("text != kept_text").selectExpr(
        "doc_key.doc_id", "keeper.doc_id AS keep_id"
    )
