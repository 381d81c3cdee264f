"""Exact similarity join that finds missed links between components without enumerating all pairs of texts.

Shingles are ordered by document frequency. Two sets that meet the threshold must share one of the rarest few shingles
of each (prefix filtering), and enough shingles must follow it in each set to reach the required overlap (positional
filtering; Xiao et al., 2008). This prunes, in linear time, texts that share only boilerplate and most heavily edited
copies. The remaining texts are grouped by the rare shingles that they share across components, and each group is
compared in tiles of bounded size, skipping the pairs within its largest component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.batches import rebatch_by_bytes, run_offsets, align_batches_to_groups
from dealscope.llm.components import connected_components, local_components
from dealscope.llm.shingles import Similarity
from dealscope.llm.tables import materialize, staged
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_TEXTS = 256
SHINGLES_PER_TEXT = 1024
COLUMN_CHUNK_SIZE = 4096


@staged
def missed_links(
    texts: DataFrame, similarity: Similarity, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all components containing similar texts.

    ``texts`` is a materialized table of ``node``, ``component``, ``n_shingles`` and ``text``.
    """
    groups = connected_components(_rare_shingle_edges(texts, similarity)).toDF(
        "node", "group"
    )
    tile_assignments = _seats(texts.drop("text").join(groups, "node"), block_texts)

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(rebatch_by_bytes(batches, "text"), "tile"):
            offsets = run_offsets(batch["tile"].to_numpy()).tolist()
            edges = np.hstack(
                [
                    _tile_edges(batch[start:end], similarity)
                    for start, end in zip(offsets, offsets[1:])
                ]
            )
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

    tiled_texts = texts.join(tile_assignments, "node").selectExpr(
        "explode(tiles) AS tile", "component", "text"
    )
    return (
        tiled_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "a long, b long")
    )


@staged
def _rare_shingle_edges(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build a star graph over the candidate texts of each prefix shingle that occurs in several components."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingle_sets = list(similarity.hashed_shingles(batch["text"]))
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, shingle_sets)))
            yield pa.record_batch(
                {"node": nodes, "shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    postings = materialize(
        texts.select("node", "text").mapInArrow(
            explode_shingles, "node long, shingle long"
        ),
        "shingles",
    )
    shared_shingles = summarise(postings, "shingle", holders="count(*)").filter(
        "holders > 1"
    )
    # The prefix excludes the most frequent ``percent`` of a set's shingles, except for one.
    ranked = lookup_join(postings, shared_shingles, "shingle", how="inner").join(
        texts.drop("text"), "node"
    )
    ranked = ranked.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS place",
    )
    in_prefix = ranked.filter(f"100L * place >= {similarity.percent} * n_shingles")
    max_size_expr = f"{100 + similarity.percent}L * place DIV {similarity.percent} - n_shingles AS reach"
    prefixes = materialize(
        in_prefix.selectExpr(
            "shingle", "node", "component", "n_shingles", max_size_expr
        ),
        "prefixes",
    )

    hubs = summarise(
        prefixes, "shingle", hub="max(struct(reach - n_shingles, node, component))"
    )
    entries = lookup_join(prefixes, hubs, "shingle").selectExpr(
        "*", "component != hub.component AS is_outside"
    )
    bounds_template = (
        "struct(min(n_shingles) {0} AS least_size, max(reach) {0} AS reach)"
    )
    overall_bounds = bounds_template.format("")
    outside_bounds = bounds_template.format("FILTER (WHERE is_outside)")
    size_bounds = summarise(
        entries, "shingle", anyone=overall_bounds, outside=outside_bounds
    )
    cross_component = lookup_join(
        entries, size_bounds.filter("outside.reach IS NOT NULL"), "shingle", how="inner"
    )
    with_bounds = cross_component.selectExpr(
        "*", "if(is_outside, anyone, outside) AS partner"
    )
    candidates = with_bounds.filter(
        "partner.least_size <= reach AND n_shingles <= partner.reach"
    )
    return candidates.selectExpr("hub.node AS a", "node AS b").distinct()


@staged
def _seats(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign ``tiles`` to each node. The largest component's blocks (``outer_blocks`` onward) never pair together."""
    members = members.selectExpr(
        "*", f"greatest(1, n_shingles / {SHINGLES_PER_TEXT}) / {block_texts} AS load"
    )
    component_loads = summarise(members, "group", "component", load="sum(load)")
    groups = summarise(
        component_loads,
        "group",
        largest="max(struct(load, component)).component",
        inner_blocks="ceil(max(load))",
        outer_blocks="greatest(1, ceil(sum(load) - max(load)))",
    )
    block_expr = "if(component = largest, outer_blocks + pmod(hash(node), inner_blocks), pmod(hash(node), outer_blocks))"
    paired_blocks_expr = (
        "sequence(0L, outer_blocks + if(component = largest, 0, inner_blocks) - 1)"
    )
    tile_expr = "xxhash64(group, least(block, partner), greatest(block, partner))"
    blocked = lookup_join(members, materialize(groups, "groups"), "group").selectExpr(
        "*", f"{block_expr} AS block"
    )
    return blocked.selectExpr(
        "node", f"transform({paired_blocks_expr}, partner -> {tile_expr}) AS tiles"
    )


def _tile_edges(tile: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    """Return a spanning forest of the links between a tile's components, using exact shingle set intersections."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in similarity.shingles(text)
        ]
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    columns = np.concatenate(shingle_sets)
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, is_shared.sum(), COLUMN_CHUNK_SIZE):
        in_chunk = (columns >= start) & (columns < start + COLUMN_CHUNK_SIZE)
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)

    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    left, right = np.nonzero(similarity.links(overlaps, sizes[:, None] + sizes))
    edges = np.array(
        [
            components,
            components[local_components(labels[left], labels[right], len(components))],
        ]
    )
    return edges[:, edges[0] != edges[1]]
