"""Render conversations as training text after a minimum-cost repair of their role sequence.

Conversations are split into parts with a bounded number of turns, and nearly all fit in one part. For longer ones, each
part gets a matrix of state transition costs, and a tree reduction with min-plus products determines the states at part
boundaries. The repair is therefore globally optimal even though no task holds the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, udf
from pyspark.sql.pandas.types import from_arrow_schema

from dealscope.llm.batches import SPAN, merge_spans
from dealscope.llm.role_repair import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    STATES,
    RepairCosts,
    min_cost_repair,
    closing_turns,
    transition_costs,
    role_of,
)
from dealscope.llm.tables import materialize
from dealscope.operators.frames import summarise
from dealscope.operators.ordering import running_totals
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

BATCH_ROWS = 256
SORTED_TURNS_EXPR = "sort_array(collect_set(struct(unnumbered, turn, role, text)))"
RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "assistant_spans": pa.list_(SPAN),
        "roles": pa.list_(pa.string()),
        **dict.fromkeys(
            ("n_turns", "n_merged", "n_relabelled", "n_inserted", "repair_cost"),
            pa.int64(),
        ),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. ``joint`` is the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape special tokens by inserting a space into each, so a message cannot inject a turn."""
        return reduce(
            lambda result, marker: result.replace(marker, f"{marker[0]} {marker[1:]}"),
            self.markers,
            text,
        )


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn may be merged into the previous one, relabelled, or have an empty turn inserted before it. Returns one row
    per ``conv_id`` and ``part`` of up to ``part_turns`` turns; concatenating the parts gives the full conversation.
    Each row has ``text``, ``assistant_spans`` (code point ranges to train on, including closing markers and excluding
    inserted turns), the ``roles`` of the turns that start in the part, the input turn count ``n_turns``, a count for
    each repair type, and ``repair_cost``.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are dropped. Null text is treated as
    empty, and null or unknown roles are inferred by the repair. Rows with a null id form one conversation. Other
    columns are ignored, and empty input gives an empty result.
    """
    if part_turns < 2:
        raise ValueError("a part holds at least two turns")
    clean_turns = turns.selectExpr(
        "named_struct('conv_id', CAST(conv_id AS BIGINT)) AS chat",
        "turn IS NULL AS unnumbered",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    long_chats = materialize(
        clean_turns.groupBy("chat").count().where(f"count > {part_turns}"), "long"
    )
    parts = summarise(
        clean_turns.join(long_chats, "chat", "left_anti"),
        "chat",
        turns=SORTED_TURNS_EXPR,
    )
    parts = _with_default_states(parts.withColumn("part", lit(0).cast("long")))
    if max_turns := long_chats.selectExpr("max(count)").first()[0]:
        deduplicated = clean_turns.join(long_chats, "chat", "left_semi").distinct()
        numbered = running_totals(
            deduplicated,
            ["unnumbered", "turn", "role", "text"],
            by=["chat"],
            position="1",
        )
        long_parts = materialize(
            summarise(
                numbered,
                "chat",
                f"(position - 1) DIV {part_turns} AS part",
                turns=SORTED_TURNS_EXPR,
            ),
            "parts",
        )
        cost_matrix_udf = udf(
            lambda roles: transition_costs(list(map(role_of, roles)), costs),
            "array<array<double>>",
        )
        matrices = long_parts.select(
            "chat", "part", cost_matrix_udf("turns.role").alias("matrix")
        )
        boundary_states = _boundary_states(
            matrices, -(-max_turns // part_turns), part_turns, costs
        )
        parts = parts.unionByName(long_parts.join(boundary_states, ["chat", "part"]))

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                chunk = batch[start : start + BATCH_ROWS].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_render_part(part, costs, template) for part in chunk],
                    RENDERED_SCHEMA,
                )

    return parts.mapInArrow(render, from_arrow_schema(RENDERED_SCHEMA))


def _with_default_states(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "*", f"{START} AS entry", "CAST(NULL AS INT) AS leave"
    )


def _boundary_states(
    matrices: DataFrame, max_parts: int, fan_in: int, costs: RepairCosts
) -> DataFrame:
    """Compute each part's entry and exit states under the minimum-cost repair. The last part's ``leave`` is null."""
    if max_parts == 1:
        return _with_default_states(matrices.drop("matrix"))

    @udf("array<array<double>>", useArrow=False)
    def min_plus_product(cost_matrices: list) -> list:
        return reduce(
            lambda left, right: (left[:, :, None] + right).min(axis=1),
            np.array(cost_matrices),
        ).tolist()

    @udf("array<int>", useArrow=False)
    def find_min_cost_path(
        cost_matrices: list, entry_state: int, exit_state: int | None
    ) -> list:
        suffix_costs = [
            np.array(
                [
                    (
                        costs.ending(state)
                        if exit_state is None
                        else 0 if state == exit_state else np.inf
                    )
                    for state in STATES
                ]
            )
        ]
        for matrix in reversed(cost_matrices[1:]):
            suffix_costs.append((matrix + suffix_costs[-1]).min(axis=1))
        states = [entry_state]
        for matrix in cost_matrices[:-1]:
            states.append(int(np.argmin(matrix[states[-1]] + suffix_costs.pop())))
        return [*states, exit_state]

    children_expr = "sort_array(collect_list(struct(part, matrix)))"
    parents = materialize(
        summarise(
            matrices, "chat", f"part DIV {fan_in} AS parent", children=children_expr
        ),
        "matrices",
    )
    parent_matrices = parents.select(
        "chat",
        col("parent").alias("part"),
        min_plus_product("children.matrix").alias("matrix"),
    )
    parent_states = _boundary_states(
        parent_matrices, -(-max_parts // fan_in), fan_in, costs
    ).withColumnRenamed("part", "parent")
    paths = parents.join(parent_states, ["chat", "parent"]).withColumn(
        "states", find_min_cost_path("children.matrix", "entry", "leave")
    )
    child_states_expr = (
        "(child, i) -> struct(child.part, states[i] AS entry, states[i + 1] AS leave)"
    )
    return paths.selectExpr("chat", f"inline(transform(children, {child_states_expr}))")


def _render_part(part: dict, costs: RepairCosts, template: ChatTemplate) -> dict:
    input_roles = [role_of(turn["role"]) for turn in part["turns"]]
    steps = min_cost_repair(input_roles, costs, part["entry"], part["leave"])
    writer = _ChatWriter(template, part["entry"])
    for turn, step in zip(part["turns"], steps):
        if step.inserted is not None:
            writer.open(step.inserted, real=False)
        if step.merged:
            writer.write(template.joint)
        else:
            writer.open(step.role, real=True)
        writer.write(template.defused(turn["text"]))
    closing_roles = closing_turns(writer.role) if part["leave"] is None else []
    for role in closing_roles:
        writer.open(role, real=False)
    if part["leave"] is None:
        writer.write(template.closing)
    return {
        **part["chat"],
        "part": part["part"],
        "text": "".join(writer.pieces),
        "assistant_spans": merge_spans(writer.trained),
        "roles": writer.roles,
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(step.inserted is not None for step in steps)
        + len(closing_roles),
        "repair_cost": sum(step.cost for step in steps)
        + costs.insert * len(closing_roles),
    }


class _ChatWriter:
    """Accumulates rendered text and training spans. A turn stays open until the next starts, so it can span parts."""

    def __init__(self, template: ChatTemplate, role: int) -> None:
        self.template = template
        self.role = role
        self.training = role == ASSISTANT
        self.length = 0
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.trained: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        if self.training and text:
            self.trained.append((self.length, self.length + len(text)))
        self.pieces.append(text)
        self.length += len(text)

    def open(self, role: int, real: bool) -> None:
        if self.role != START:
            self.write(self.template.closing)
        self.role, self.training = role, False
        self.roles.append(ROLE_NAMES[role])
        self.write(self.template.opening.format(role=ROLE_NAMES[role]))
        self.training = real and role == ASSISTANT
