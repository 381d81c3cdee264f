"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All stages except the last preserve the input schema.
Run with ``spark-submit corpus_pipeline.py SOURCE TARGET``; rerunning with the same inputs resumes the pipeline.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dealscope.llm.decontamination import decontaminate
from dealscope.llm.exact_dedup import drop_duplicates
from dealscope.llm.near_dedup import drop_near_duplicates
from dealscope.llm.packing import pack_documents
from dealscope.llm.queries import read
from dealscope.llm.tables import shuffles_released
from dealscope.llm.toxicity import fit_toxicity
from dealscope.session import build_session
from dealscope.sources.files import Location
from dealscope.sources.scratch import working_space
from dealscope.sources.store import Store, read_commits

LAYER = "corpus"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Nothing is dropped if no labels are usable.

    Null or empty text is scored as text with no in-vocabulary words. Duplicate rows are kept or dropped together.
    """
    return fit_toxicity(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts form one group. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, texts with no words are not clustered, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document containing a ``benchmark`` passage, since the surrounding text often leaks the answer.

    Null or empty text never matches, duplicate rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    return decontaminate(docs, read(spark, sf_dir, "benchmark"), max_hit_share=0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments of packed sequences, each matching the corpus's source mix.

    Null or empty text yields only the EOS token, a null source is queued with the small sources, and empty input
    produces no segments.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, store: Store | None = None, run_id: str = "once"
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet for the next to read.

    Outputs are written to ``corpus/<stage>`` in ``store``, which defaults to a temporary store. Stages already
    committed under the same ``run_id`` are skipped.
    """
    store = store or Store.temporary(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = store.table(LAYER, name)
        if not table.find(run_id):
            with working_space(spark), shuffles_released(spark):
                table.replace(stage(spark, docs, sf_dir), run_id)
        docs = read_commits([table.find(run_id)])
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="root folder of the store, outside the source")
    options = parser.parse_args()
    spark = build_session()
    store = Store(spark, options.target)
    run(spark, options.source, store, Location(spark, options.source).fingerprint())
    for name, _ in STAGES:
        print(f"{name:16}{store.table(LAYER, name).read().count():>15,} rows")


if __name__ == "__main__":
    main()
