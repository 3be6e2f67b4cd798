"""Minimum-cost repair of a sequence of chat roles, using dynamic programming over an automaton.

The automaton's state is the role of the last message. Each turn either merges into that message or
starts a new one, with its original role or a new one, after any empty messages the rules require.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from larder.errors import SettingError

START = "start"


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("user", "system"),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "system": ("user",),
        "tool": ("assistant",),
    }


def _default_aliases() -> dict[str, str]:
    return {"human": "user", "gpt": "assistant", "bot": "assistant", "function": "tool"}


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions (including from ``START``), allowed final roles, and repair costs.

    ``guess_cost`` is the cost of assigning a role to a turn whose role is null or unknown. Ties
    between repairs go to the role listed earlier in ``follows``.
    """

    follows: Mapping[str, Sequence[str]] = field(default_factory=_default_transitions)
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_default_aliases)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.5
    guess_cost: float = 0.5


class RepairStep(NamedTuple):
    """A transition for one turn: merge it, or append it after the ``inserted`` empty messages."""

    cost: float
    merges: bool = False
    inserted: tuple[str, ...] = ()


class TurnAutomaton:
    """Minimum-cost ``steps`` from each state to each role, and from each state to a valid end."""

    def __init__(self, rules: TurnRules) -> None:
        self.rules = rules
        self.roles = [role for role in rules.follows if role != START]
        self.states = [START, *self.roles]
        self.steps: dict[tuple[str, str], RepairStep] = {}
        self.endings: dict[str, RepairStep] = {}
        for state in self.states:
            paths = self._shortest_routes(state)
            for role in self.roles:
                candidates = (
                    [RepairStep(rules.merge_cost, True)]
                    if role == state
                    else [RepairStep(math.inf)]
                )
                candidates += (
                    [self._inserting(paths[role][:-1])] if role in paths else []
                )
                self.steps[state, role] = min(candidates)
            paths[state] = ()
            endings = (
                self._inserting(paths[role]) for role in rules.final if role in paths
            )
            self.endings[state] = min(endings, default=RepairStep(math.inf))
        if math.isinf(self.endings[START].cost):
            raise SettingError("the turn rules allow no conversation")

    def _inserting(self, roles: tuple[str, ...]) -> RepairStep:
        return RepairStep(len(roles) * self.rules.insert_cost, False, roles)

    def _shortest_routes(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest path from ``state`` to each reachable role, including that role."""
        paths, frontier = {}, [(state, ())]
        for current, path in frontier:
            for role in self.rules.follows.get(current, ()):
                if role not in paths:
                    paths[role] = (*path, role)
                    frontier.append((role, paths[role]))
        return paths

    def known_role(self, raw_role: str | None) -> str | None:
        """Normalize the case, whitespace and alias of ``raw_role``; return None if unknown."""
        name = (raw_role or "").strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self.roles else None

    def label_cost(self, original_role: str | None, role: str) -> float:
        """Return the cost of assigning ``role`` to a turn that has ``original_role``."""
        if original_role is None:
            return self.rules.guess_cost
        return 0.0 if original_role == role else self.rules.relabel_cost

    def cheapest(
        self, original_roles: Sequence[str | None], start_state: str
    ) -> "Trellis":
        """Compute the minimum-cost paths through ``original_roles`` from ``start_state``."""
        trellis = Trellis(start_state)
        for original_role in original_roles:
            trellis.advance(
                self.roles,
                lambda state, role: self.steps[state, role].cost
                + self.label_cost(original_role, role),
            )
        return trellis

    def best_exit(self, trellis: "Trellis") -> str:
        """Return the last state of the minimum-cost complete conversation."""
        return min(
            trellis.costs,
            key=lambda state: trellis.costs[state] + self.endings[state].cost,
        )


class Trellis:
    """A Viterbi trellis: the minimum ``costs`` of reaching each state, with backpointers."""

    def __init__(self, start_state: str) -> None:
        self.costs = {start_state: 0.0}
        self._came_from: list[dict[str, str]] = []

    def advance(
        self, states: Sequence[str], cost_fn: Callable[[str, str], float]
    ) -> None:
        """Advance one step into each of ``states``, using ``cost_fn`` for transition costs."""
        costs, backpointers = {}, {}
        for state in states:
            totals = {
                prev: cost + cost_fn(prev, state) for prev, cost in self.costs.items()
            }
            backpointers[state] = min(totals, key=totals.get)
            costs[state] = totals[backpointers[state]]
        self.costs = costs
        self._came_from.append(backpointers)

    def path_to(self, state: str) -> list[str]:
        """Return the state after each step on the minimum-cost path to ``state``."""
        path = []
        for backpointers in reversed(self._came_from):
            path.append(state)
            state = backpointers[state]
        return path[::-1]
