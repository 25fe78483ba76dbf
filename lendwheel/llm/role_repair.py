"""Minimum-cost repair of an invalid chat role sequence, using dynamic programming.

The state machine's state is the role of the current turn. Each turn moves it to the role assigned
to that turn: its original role, or another one at the relabel cost. If that transition is not
allowed, the turn is merged into the current one, or empty turns are inserted before it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from operator import add
from typing import NamedTuple

ROLES = ("start", "system", "user", "assistant", "tool")
START, SYSTEM, USER, ASSISTANT, TOOL = STATES = range(len(ROLES))
UNKNOWN = START
# Valid next roles for each role. A conversation must end with an assistant turn.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# A repair never creates a system or tool turn.
_SPEAKER_ROLES = (USER, ASSISTANT)

type Costs = Sequence[float]
type Step = Sequence[Costs]


class Transition(NamedTuple):
    """The repair, if any, that connects a turn to the previous one."""

    cost: float
    merged: bool
    inserted: tuple[int, ...]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. Merging is the least lossy, so it is cheapest by default."""

    merge: float = 2
    relabel: float = 3
    insert: float = 3

    @cached_property
    def bridges(self) -> list[list[Transition]]:
        """The minimum-cost transition from each state to each role."""
        return [[self._bridge(state, role) for role in STATES] for state in STATES]

    @cached_property
    def steps(self) -> list[Step]:
        """The state-to-state cost matrix for each original role of a turn."""
        return [
            [
                [
                    self._label_cost(original_role, role) + transitions[role].cost
                    for role in STATES
                ]
                for transitions in self.bridges
            ]
            for original_role in STATES
        ]

    @cached_property
    def closing_costs(self) -> Costs:
        """The cost of ending the conversation in each state."""
        return [self.insert * len(self.closing_turns(state)) for state in STATES]

    def closing_turns(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty turns to append so the conversation ends validly."""
        return (
            ()
            if state == ASSISTANT
            else (*self.bridges[state][ASSISTANT].inserted, ASSISTANT)
        )

    def _label_cost(self, original: int, assigned: int) -> float:
        return (
            0
            if original == assigned
            else self.relabel if assigned in _SPEAKER_ROLES else math.inf
        )

    def _bridge(self, state: int, role: int) -> Transition:
        insertions = (
            inserted
            for count in range(3)
            for inserted in product(_SPEAKER_ROLES, repeat=count)
        )
        candidates = [
            Transition(self.insert * len(inserted), False, inserted)
            for inserted in insertions
            if all(
                next_role in ALLOWED_TRANSITIONS[prev_role]
                for prev_role, next_role in pairwise((state, *inserted, role))
            )
        ]
        merge_cost = self.merge if state == role != START else math.inf
        return min([*candidates, Transition(merge_cost, True, ())])


def find_min_cost_path(
    start_state: int, steps: Sequence[Step], end_costs: Costs
) -> tuple[float, list[int]]:
    """Return the minimum total cost and the state after each step. Ties favour the earlier role."""
    costs_to_go = [end_costs]
    for step in reversed(steps):
        costs_to_go.append([min(map(add, costs, costs_to_go[-1])) for costs in step])
    total_cost = costs_to_go.pop()[start_state]
    path = [start_state]
    for step in steps:
        candidate_costs = list(map(add, step[path[-1]], costs_to_go.pop()))
        path.append(candidate_costs.index(min(candidate_costs)))
    return total_cost, path[1:]


def only(end_state: int) -> Costs:
    """Return end costs that force the path to finish in ``end_state``."""
    return [0 if state == end_state else math.inf for state in STATES]
