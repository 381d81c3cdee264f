"""Minimum-cost repair of a chat role sequence, using dynamic programming over a finite-state machine.

A valid chat has an optional system turn followed by alternating user and assistant turns, starting with the user and
ending with the assistant. The state is the role of the previous turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Role of the empty filler turn that can be inserted after each state.
FILLER_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Lowercase aliases that chat datasets use for the three roles.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
}
ROLE_BY_ALIAS = {
    alias: role for role, aliases in ROLE_ALIASES.items() for alias in aliases
}


class RepairStep(NamedTuple):
    """The repair for one turn: its ``role``, any empty turn ``inserted`` before it, and whether it is ``merged``."""

    cost: int
    role: int
    inserted: int | None = None
    merged: bool = False


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. Assigning any role to a turn of unknown role costs ``name_unknown``."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    name_unknown: int = 1

    def steps(self, state: int, input_role: int | None) -> Iterator[RepairStep]:
        """Yield every transition from ``state`` for a turn with ``input_role``. A step's role is the next state."""
        for role in ROLE_NAMES:
            label_cost = (
                0
                if role == input_role
                else self.name_unknown if input_role is None else self.relabel
            )
            if role == state:
                yield RepairStep(label_cost + self.merge, role, merged=True)
            if role == FILLER_ROLE[state] or (state, role) == (START, SYSTEM):
                yield RepairStep(label_cost, role)
            if role == FILLER_ROLE[FILLER_ROLE[state]]:
                yield RepairStep(
                    label_cost + self.insert, role, inserted=FILLER_ROLE[state]
                )

    def ending(self, state: int) -> int:
        return self.insert * len(closing_turns(state))


def closing_turns(state: int) -> list[int]:
    """Return the roles of the empty turns needed to complete a valid chat from ``state``."""
    return (
        []
        if state == ASSISTANT
        else [FILLER_ROLE[state], *closing_turns(FILLER_ROLE[state])]
    )


def role_of(spelling: str | None) -> int | None:
    return ROLE_BY_ALIAS.get((spelling or "").strip().lower())


def min_cost_repair(
    roles: Sequence[int | None],
    costs: RepairCosts,
    start_state: int = START,
    end_state: int | None = None,
) -> list[RepairStep]:
    """Return one step per turn, from ``start_state`` to ``end_state`` (by default, the cheapest valid ending)."""
    totals, backpointers = _build_dp_table(roles, costs, start_state)
    state = (
        min(STATES, key=lambda last: totals[last] + costs.ending(last))
        if end_state is None
        else end_state
    )
    steps = []
    for choices in reversed(backpointers):
        state, step = choices[state]
        steps.append(step)
    return steps[::-1]


def transition_costs(
    roles: Sequence[int | None], costs: RepairCosts
) -> list[list[float]]:
    """Return the minimum repair cost for each start and end state. These matrices compose by min-plus products."""
    return [_build_dp_table(roles, costs, start_state)[0] for start_state in STATES]


def _build_dp_table(
    roles: Sequence[int | None], costs: RepairCosts, start: int
) -> tuple[list[float], list[dict]]:
    totals = [0.0 if state == start else math.inf for state in STATES]
    backpointers = []
    for input_role in roles:
        prev_totals, totals, choices = totals, [math.inf] * len(STATES), {}
        for state in (state for state in STATES if prev_totals[state] < math.inf):
            for step in costs.steps(state, input_role):
                if prev_totals[state] + step.cost < totals[step.role]:
                    totals[step.role], choices[step.role] = prev_totals[
                        state
                    ] + step.cost, (state, step)
        backpointers.append(choices)
    return totals, backpointers
