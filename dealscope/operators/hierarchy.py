"""Rollups over hierarchies of arbitrary depth, with cycle handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from dealscope.operators.frames import aliased_columns, union_by_name, summarise
from dealscope.operators.joins import lookup_join
from dealscope.sources.scratch import materialize


def roll_up(nodes: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Sum ``amounts`` over each node and all its descendants.

    ``nodes`` has a unique ``node``, its ``parent`` and the non-null amounts. A node with a null or unknown parent is
    a root. The result adds ``top``, the node's root, and ``depth``, its distance from that root; both are null if
    its ancestor path enters a cycle. A node on a cycle gets the total of the cycle and all its descendants.

    Uses pointer doubling: after ``k`` iterations each node points to the ancestor ``2^k`` levels up and holds the
    total of the nodes fewer than ``2^k`` levels below it. This keeps one row per node rather than one per ancestor,
    and takes O(log depth) iterations. Converged nodes leave the active set, so a few long paths add little cost.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "node AS jump")
    active_df = lookup_join(nodes, parent_lookup, "parent").selectExpr(
        "node",
        "jump",
        "coalesce(jump, node) AS top",
        "IF(jump IS NULL, 0L, 1L) AS depth",
        "node AS least_passed",
        "true AS is_target",
        *amounts,
    )
    active_df = materialize(active_df, "hierarchy")
    converged_dfs = []
    while True:
        progress = Observation()
        step_df = _pointer_doubling_step(active_df, amounts).observe(
            progress, *aliased_columns(climbing="count(jump)", moved="count_if(moved)")
        )
        step_df = materialize(step_df, "hierarchy")
        if not (progress.get["climbing"] and progress.get["moved"]):
            return _with_cycle_totals(
                union_by_name([*converged_dfs, step_df]), step_df, nodes, amounts
            )
        converged_dfs.append(step_df.filter("jump IS NULL AND NOT is_target"))
        active_df = step_df.filter("jump IS NOT NULL OR is_target")


def _pointer_doubling_step(active_df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Run one iteration. Once no node has ``moved``, only cycle nodes are targets, each with its cycle's minimum id."""
    ancestors = active_df.selectExpr(
        "node AS jump", "struct(jump, top, depth, least_passed) AS ahead"
    )
    descendant_totals = summarise(
        active_df,
        "jump AS node",
        arrivals="count(*)",
        **{f"below_{a}": f"try_sum({a})" for a in amounts},
    )
    return lookup_join(
        active_df.join(descendant_totals, "node", "left"), ancestors, "jump"
    ).selectExpr(
        "node",
        "ahead.jump AS jump",
        "coalesce(ahead.top, top) AS top",
        "depth + coalesce(ahead.depth, 0) AS depth",
        "least(least_passed, ahead.least_passed) AS least_passed",
        "ahead.least_passed AS loop",
        "arrivals IS NOT NULL AS is_target",
        "is_target AND (arrivals IS NULL OR ahead.least_passed < least_passed) AS moved",
        *(
            f"try_add({amount}, coalesce(below_{amount}, 0)) AS {amount}"
            for amount in amounts
        ),
    )


def _with_cycle_totals(
    rollup_df: DataFrame,
    last_step_df: DataFrame,
    nodes: DataFrame,
    amounts: Sequence[str],
) -> DataFrame:
    """Recompute totals for nodes on cycles, which pointer doubling counts again on every pass around the cycle."""
    rootless_nodes = (
        last_step_df.filter("jump IS NOT NULL")
        .select("node", "loop")
        .join(nodes, "node")
    )
    cycle_totals = summarise(
        rootless_nodes,
        "loop",
        **{f"loop_{amount}": f"sum({amount})" for amount in amounts},
    )
    return lookup_join(rollup_df, cycle_totals, "loop").selectExpr(
        "node",
        "IF(jump IS NULL, top, NULL) AS top",
        "IF(jump IS NULL, int(depth), NULL) AS depth",
        *(
            f"IF(jump IS NOT NULL AND is_target, loop_{amount}, {amount}) AS {amount}"
            for amount in amounts
        ),
    )
