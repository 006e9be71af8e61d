"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite automaton.

The automaton's state is the role of the current turn. Each message maps to a matrix of transition costs, so a sequence
of messages is the min-plus product of their matrices, and a long conversation can be solved exactly in chunks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START_STATE = "start"

# Allowed next roles for each state.
CHAT_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}


class RepairAction(NamedTuple):
    """The repair for one message: empty turns to insert first, its role, and whether to merge it into the current turn."""

    cost: float
    inserted: tuple[str, ...] = ()
    role: str = START_STATE
    merged: bool = False


@dataclass(frozen=True)
class TurnAutomaton:
    """Valid role transitions and the cost of each repair. The first key of ``follows`` is the start state.

    Assigning a role to a message with a missing or unknown one costs ``label_cost``. Ties are broken in favor of the
    repair whose later turns have roles listed earlier in ``follows``.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: CHAT_TRANSITIONS
    )
    last_role: str = "assistant"
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.0
    label_cost: float = 1.0

    @cached_property
    def states(self) -> list[str]:
        return list(self.follows)

    def _route(self, state: str, role: str) -> tuple[str, ...] | None:
        """Return the shortest path from ``state`` up to and including a new ``role`` turn, or None if unreachable."""
        paths = [(next_role,) for next_role in self.follows[state]]
        visited = set()
        for path in paths:
            if path[-1] == role:
                return path
            if path[-1] not in visited:
                visited.add(path[-1])
                paths += [(*path, next_role) for next_role in self.follows[path[-1]]]
        return None

    def _move(self, observed: str | None, state: str, role: str) -> RepairAction:
        role_cost = (
            0
            if observed == role
            else self.label_cost if observed is None else self.relabel_cost
        )
        candidates = [RepairAction(np.inf)]
        if path := self._route(state, role):
            candidates.append(
                RepairAction(
                    role_cost + self.insert_cost * (len(path) - 1), path[:-1], role
                )
            )
        if state == role != self.states[0]:
            candidates.append(
                RepairAction(role_cost + self.merge_cost, (), role, merged=True)
            )
        return min(candidates)

    @cached_property
    def _moves(self) -> dict[str | None, list[list[RepairAction]]]:
        return {
            observed: [
                [self._move(observed, state, role) for role in self.states]
                for state in self.states
            ]
            for observed in (None, *self.states[1:])
        }

    @cached_property
    def _costs(self) -> dict[str | None, np.ndarray]:
        return {
            role: np.array([[action.cost for action in row] for row in actions])
            for role, actions in self._moves.items()
        }

    def _known(self, roles: Sequence[str | None]) -> list[str | None]:
        return [role if role in self._moves else None for role in roles]

    @cached_property
    def closings(self) -> list[RepairAction]:
        """For each state, the action that appends the empty turns needed to end the conversation."""
        paths = [
            () if state == self.last_role else self._route(state, self.last_role)
            for state in self.states
        ]
        return [
            (
                RepairAction(np.inf)
                if path is None
                else RepairAction(self.insert_cost * len(path), path)
            )
            for path in paths
        ]

    def transfer(self, roles: Sequence[str | None]) -> np.ndarray:
        """Return the minimum cost of processing ``roles`` for every pair of start and end states."""
        return min_plus_product([self._costs[role] for role in self._known(roles)])

    def cheapest_states(
        self,
        cost_matrices: Sequence[np.ndarray],
        start_state: int,
        end_state: int | None,
    ) -> list[int]:
        """Return the minimum-cost state path, including both endpoints. No ``end_state`` means the conversation ends."""
        costs = np.where(np.arange(len(self.states)) == start_state, 0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            totals = costs[:, None] + matrix
            backpointers.append(totals.argmin(0))
            costs = totals.min(0)
        path = [
            (
                int(np.argmin(costs + [action.cost for action in self.closings]))
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: int = 0,
        end_state: int | None = None,
    ) -> tuple[list[RepairAction], RepairAction]:
        """Return one repair action per message and a closing action, which is a no-op if ``end_state`` is given."""
        observed = self._known(roles)
        path = self.cheapest_states(
            [self._costs[role] for role in observed], start_state, end_state
        )
        actions = [
            self._moves[role][source][target]
            for role, source, target in zip(observed, path, path[1:])
        ]
        return actions, (
            self.closings[path[-1]] if end_state is None else RepairAction(0.0)
        )


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of the cost matrices."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(1), cost_matrices)
