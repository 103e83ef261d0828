"""An online Viterbi decoder that emits its path as soon as the survivor paths converge.

The best path into each state ends at a leaf of a backpointer tree. Nodes are reference counted, so
a branch is freed with its last survivor. The path up to the survivors' common ancestor is final
regardless of future input, so it is emitted and discarded. Only the unresolved suffixes stay in
memory, and they are never truncated, so ties are never broken prematurely.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to state ``target``, with its cost and a caller-defined label."""

    target: int
    cost: int
    label: object = None


# The outgoing transitions of each state, in tie-breaking order (most preferred first).
Stage = Sequence[Sequence[Transition]]


@dataclass(slots=True, eq=False)
class _Node:
    parent: _Node | None
    step: Transition
    total: int
    n_references: int = 1


class ViterbiDecoder:
    """Finds the minimum-cost path from ``state``, breaking ties by transition order.

    ``slack`` must be an upper bound on the difference in remaining cost between any two states. A
    survivor that trails by more can never be optimal, and pruning it lets the others converge.
    """

    def __init__(self, state: int, slack: int) -> None:
        self._slack = slack
        self._root = _Node(None, Transition(state, 0), 0)
        # Survivors stay sorted by their full paths, so comparing indices compares those paths.
        self._survivors = [self._root]

    def outcomes(self) -> list[Transition]:
        """Return the state and total cost of each survivor, most preferred path first."""
        return [Transition(node.step.target, node.total) for node in self._survivors]

    def advance(self, stage: Stage) -> list[Transition]:
        """Process one stage and return the newly finalized transitions."""
        best: dict[int, _Node] = {}
        for node in self._survivors:
            for step in stage[node.step.target]:
                total = node.total + step.cost
                current_best = best.get(step.target)
                if current_best is None or total < current_best.total:
                    best.pop(step.target, None)
                    best[step.target] = _Node(node, step, total)
        max_cost = min(node.total for node in best.values()) + self._slack
        previous_survivors = self._survivors
        self._survivors = [node for node in best.values() if node.total <= max_cost]
        for node in self._survivors:
            node.parent.n_references += 1
        for node in previous_survivors:
            _release_node(node)
        return self._coalesce()

    def _coalesce(self) -> list[Transition]:
        """Move the root to the survivors' common ancestor and return the transitions traversed."""
        if self._root.n_references > 1:
            return []
        path, node = [], self._survivors[0]
        while node is not self._root:
            path.append(node)
            node = node.parent
        finalized = []
        while path and self._root.n_references == 1:
            self._root = path.pop()
            finalized.append(self._root.step)
        self._root.parent = None
        return finalized


def _release_node(node: _Node) -> None:
    node.n_references -= 1
    while not node.n_references:
        node = node.parent
        node.n_references -= 1
