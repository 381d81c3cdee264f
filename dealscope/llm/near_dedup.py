"""Near-duplicate detection by circulant MinHash, LSH banding and exact verification.

1. Documents with the same shingle set are collapsed into one node, so duplicates add no further cost.
2. Nodes whose signatures match in a whole band share a bucket.
3. Each node's full shingle set is compared with that of the most central node in each of its buckets. This is linear
   in the bucket size, and resolves the bucket if its other nodes end up connected.
4. The nodes of unresolved buckets go through an exact similarity join (:mod:`dealscope.llm.missed_links`).

Bucket sizes are not capped, so a link is missed only if no band matches. With the default bands, the false negative
rate is one pair in four million at exactly 75% similarity, and one in a billion at 80%.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from dealscope.llm.batches import combine, mix64, batched_text_udf
from dealscope.llm.components import connected_components
from dealscope.llm.missed_links import missed_links
from dealscope.llm.shingles import Similarity, minhash_permutations, minhash_signatures
from dealscope.llm.skew import salted_join
from dealscope.llm.tables import materialize, staged, select_texts, exclude_documents
from dealscope.operators.arrays import to_vectors
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

SKETCH_SCHEMA = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class LshBanding:
    """LSH layout of ``bands`` x ``rows`` hashes. At similarity ``s``, a band matches with probability ``s ** rows``."""

    bands: int = 40
    rows: int = 4
    seed: int = 1


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster),
    ``kept`` and ``doc_key``.

    A null, empty or blank text has no shingles and matches nothing. A null id sorts last, and is the
    ``component_id`` only if all ids in the cluster are null. Rows with the same id and text get the same result.
    Empty input returns an empty result.
    """
    if not 0 < similarity.percent <= 100 or similarity.shingle_words < 1:
        raise ValueError(
            "a shingle has at least one word, and the similarity lies above 0 and up to 100 percent"
        )
    return _grouped(docs, similarity, banding).selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_key = keeper AS kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by :func:`find_near_duplicates`."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity, banding).filter("NOT kept")
    )


@staged
def _grouped(docs: DataFrame, similarity: Similarity, banding: LshBanding) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, similarity, banding), "sketches")
    first_doc_expr = "min(struct(doc_key.doc_id IS NULL AS nameless, doc_key))"
    nodes = summarise(
        sketches.filter("n_shingles > 0"),
        "set_digest",
        "n_shingles",
        "buckets",
        first=first_doc_expr,
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    clustered = _with_components(nodes, _components(nodes, docs, similarity))
    canonical = lookup_join(
        clustered,
        summarise(clustered, "component", keeper="min(first).doc_key"),
        "component",
    )
    return lookup_join(
        sketches, canonical.select("set_digest", "keeper"), "set_digest"
    ).selectExpr("doc_key", "n_shingles", "coalesce(keeper, doc_key) AS keeper")


def _compute_sketches(
    docs: DataFrame, similarity: Similarity, banding: LshBanding
) -> DataFrame:
    permutations_bc = docs.sparkSession.sparkContext.broadcast(
        minhash_permutations(banding.seed, banding.bands * banding.rows)
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.hashed_shingles(texts))
        bands = minhash_signatures(shingle_sets, *permutations_bc.value).reshape(
            len(shingle_sets), banding.bands, banding.rows
        )
        buckets = reduce(
            combine,
            np.moveaxis(bands, 2, 0),
            mix64(np.arange(1, banding.bands + 1, dtype=np.uint64)),
        )
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ),
            to_vectors(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH_SCHEMA))

    sketched = select_texts(docs).withColumn(
        "sketch", batched_text_udf(sketch_batch, SKETCH_SCHEMA)("text")
    )
    return sketched.select("doc_key", "sketch.*")


@staged
def _components(nodes: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the connected component of each node that shares a bucket with another."""
    spokes = _spokes(nodes)
    candidates = nodes.join(
        spokes.selectExpr("explode(array(node, hub)) AS node").distinct(),
        "node",
        "left_semi",
    )
    texts = select_texts(docs).join(
        candidates.select("first.doc_key", "node", "n_shingles"), "doc_key"
    )
    texts = materialize(texts.select("node", "n_shingles", "text").distinct(), "texts")

    components = connected_components(_confirmed(spokes, texts, similarity))
    members = _with_components(spokes, components)
    unresolved_buckets = summarise(
        members, "bucket", split="min(component) < max(component)"
    ).filter("split")
    unresolved_nodes = (
        lookup_join(members, unresolved_buckets, "bucket", how="inner")
        .select("node", "component")
        .distinct()
    )
    merged = connected_components(
        missed_links(
            materialize(texts.join(unresolved_nodes, "node"), "doubtful"), similarity
        )
    )
    clustered = lookup_join(
        _with_components(texts.select("node"), components),
        merged.toDF("component", "top"),
        "component",
    )
    return clustered.selectExpr("node", "coalesce(top, component) AS component")


@staged
def _spokes(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in a shared ``bucket`` with the bucket's ``hub``, its node with the most collisions overall.

    Among edited copies of one text, the hub tends to be the original, which is similar to the most copies.
    """
    entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    collision_counts = summarise(entries, "bucket", mates="count(*) - 1").filter(
        "mates > 0"
    )
    members = lookup_join(entries, collision_counts, "bucket", how="inner")
    members = materialize(
        members.selectExpr(
            "bucket", "node", "sum(mates) OVER (PARTITION BY node) AS reach"
        ),
        "members",
    )
    hubs = summarise(members, "bucket", hub="max(struct(reach, node)).node")
    return (
        lookup_join(members, hubs, "bucket")
        .filter("node != hub")
        .select("bucket", "node", "hub")
    )


@staged
def _confirmed(
    spokes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct candidate edges whose exact similarity meets the threshold, prefiltering by set size."""

    def is_similar(node_texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        hub_sets = map(lru_cache(1)(similarity.shingles), hub_texts.to_pylist())
        pairs = zip(map(similarity.shingles, node_texts.to_pylist()), hub_sets)
        return pa.array(
            [
                similarity.links(len(left & right), len(left) + len(right))
                for left, right in pairs
            ]
        )

    pairs = spokes.select("node", "hub").distinct()
    hubs = texts.selectExpr(
        "node AS hub", "n_shingles AS hub_shingles", "text AS hub_text"
    )
    hubs = materialize(
        hubs.join(summarise(pairs, "hub", group_size="count(*)"), "hub"), "hubs"
    )
    pairs = lookup_join(pairs, hubs.drop("hub_text"), "hub").join(texts, "node")
    size_filter = f"100 * least(n_shingles, hub_shingles) >= {similarity.percent} * greatest(n_shingles, hub_shingles)"
    pairs = salted_join(
        pairs.filter(size_filter), hubs.drop("hub_shingles"), "hub", "node"
    )
    checked = pairs.withColumn(
        "linked",
        batched_text_udf(is_similar, pa.bool_()).asNondeterministic()(
            "text", "hub_text"
        ),
    )
    return checked.filter("linked").selectExpr("hub AS a", "node AS b")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
