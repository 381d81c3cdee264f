"""Synthetic documents for testing the corpus operators, and a helper for comparing results with duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, added to their input to test for name collisions.
COLLIDING_COLUMNS = (
    "row",
    "doc_key",
    "kept",
    "score",
    "found",
    "tie",
    "anchor",
    "node",
    "ids",
    "label",
    "a.b",
)


def random_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(str(seed))
    return " ".join(
        f"{'wéW'[word_id % 3]}{word_id:x}"
        for word_id in rng.choices(range(vocab_size), k=num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for position in Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, duplicate rows and IDs, ties, unusual characters, and repetitive or long text."""
    base = random_text("base", 120)
    passage = random_text("passage", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, "o n e"),
        (7, "one "),
        (8, "\x00"),
        (10, base),
        (9, base),
        (11, base.replace(" ", " \n")),
        (12, replace_random_words(base, 1, 2)),
        (-13, base.upper()),
        (14, random_text("twice", 80)),
        (14, random_text("twice", 80)),
        (15, random_text("one id", 50)),
        (15, f"{random_text('two texts', 50)} {passage}"),
        (None, base),
        (None, random_text("nameless", 70)),
        (None, None),
        (16, f"{passage}\n{random_text('middle', 30)}\n{passage}"),
        (2**62, f"😀 {passage} 😀"),
        (17, "a" * 201),
        (18, "b" * 200),
        (19, "ha " * 3000),
        (20, "ha " * 14),
        (21, "x y z " * 900),
        (22, "-" * 5000),
        (23, f"{random_text('long', 230_000)} {passage} {'q' * 3000}"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, adding ``COLLIDING_COLUMNS`` as extra columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
