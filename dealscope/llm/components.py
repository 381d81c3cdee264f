"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.batches import combine
from dealscope.llm.tables import materialize, staged
from dealscope.operators.frames import create_empty_df, summarise
from dealscope.operators.joins import lookup_join
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each task contracts a range partition of the sorted adjacency lists, choosing roots by random rank. When tasks
    assign different roots to a node, those roots are linked in a smaller graph, which is contracted recursively until
    it fits in one task. The number of rounds is logarithmic in the node count regardless of graph diameter, and the
    edges of a high-degree node are spread across several tasks.
    """
    if not (n_edges := edges.count()):
        return create_empty_df(edges.sparkSession, "node bigint, component bigint")
    return _contracted(edges, -(-2 * n_edges // edges_per_task), edges_per_task, seed)


def local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component. Nodes must be numbered from 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


@staged
def _contracted(
    edges: DataFrame, tasks: int, edges_per_task: int, seed: int
) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            local_edges = pa.concat_batches(edge_batches)
            endpoints = np.concatenate([local_edges["a"], local_edges["b"]])
            _, first_indices, ranks = np.unique(
                combine(endpoints.view(np.uint64), seed),
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[local_components(*np.split(ranks, 2), len(nodes))],
                }
            )

    if tasks == 1:
        return (
            edges.coalesce(1)
            .mapInArrow(contract_partition, "node long, root long")
            .toDF("node", "component")
        )
    adjacency_df = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    roots_df = materialize(
        adjacency_df.repartitionByRange(tasks, "a", "b").mapInArrow(
            contract_partition, "node long, root long"
        ),
        "stars",
    )
    parents_df = summarise(roots_df, "node", parent="min(root)")
    conflicts_df = (
        lookup_join(roots_df, parents_df, "node")
        .filter("root != parent")
        .selectExpr("root AS a", "parent AS b")
    )
    root_components_df = connected_components(
        materialize(conflicts_df.distinct(), "edges"), edges_per_task, seed + 1
    )
    labeled_df = lookup_join(
        parents_df, root_components_df.toDF("parent", "top"), "parent"
    )
    return labeled_df.selectExpr("node", "coalesce(top, parent) AS component")
