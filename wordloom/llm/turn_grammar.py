"""The required order of roles in a conversation, and the minimum-cost edits that enforce it.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are encoded by their first letter. Within tasks, a turn is represented by its turn code: the
role code, followed by the first letter of its fault if it has one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from typing import NamedTuple

from wordloom.llm.viterbi import ViterbiDecoder, Stage, Transition

STATES = EMPTY, PROMPTED, ASKED, ANSWERED = range(4)
ROLE_CODES = ("s", "u", "a")
OTHER_ROLE_CODE = "x"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """An edit's one-letter code and the role it assigns to the turn, if any."""

    kind: str
    role: str | None = None


class TurnGrammar:
    """Transitions for each turn code, weighted by ``costs``. Ties break by edit code order."""

    def __init__(self, costs: EditCosts) -> None:
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError(
                "every edit must cost 1 or more, and the surcharge 0 or more"
            )
        self._costs = costs
        role_fault_pairs = product([*ROLE_CODES, OTHER_ROLE_CODE], ["", *FAULTS])
        self._stages = {
            role_code
            + fault[:1]: [self._steps(state, role_code, fault) for state in STATES]
            for role_code, fault in role_fault_pairs
        }

    def decoder(self, state: int = EMPTY) -> ViterbiDecoder:
        """Create a decoder that starts in ``state``.

        The slack is safe because any state can follow another state's path with at most two
        insertions and the deletion of a system turn.
        """
        return ViterbiDecoder(state, slack=2 * self._costs.insert + self._costs.delete)

    def ending(self) -> Stage:
        """Return the final stage, which inserts the turns needed to complete the conversation."""
        question = Edit(INSERT, "user")
        answer = Edit(INSERT, "assistant")
        missing = {
            EMPTY: (),
            PROMPTED: (question, answer),
            ASKED: (answer,),
            ANSWERED: (),
        }
        return [
            [Transition(EMPTY, self._costs.insert * len(missing[s]), missing[s])]
            for s in STATES
        ]

    def crossings(self, turn_codes: Iterable[str]) -> Stage:
        """Collapse a run of turns into one stage of best transitions from start to end states."""
        decoders = [self.decoder(state) for state in STATES]
        for code, decoder in product(turn_codes, decoders):
            decoder.advance(self._stages[code])
        return [decoder.outcomes() for decoder in decoders]

    def cheapest_edits(
        self,
        turn_codes: Iterable[str],
        start_state: int = EMPTY,
        end_state: int | None = None,
    ) -> tuple[list[Edit], int]:
        """Return the minimum-cost edits from ``start_state`` to ``end_state``, and their cost.

        If ``end_state`` is None, the edits complete the conversation.
        """
        decoder = self.decoder(start_state)
        steps = [
            step for code in turn_codes for step in decoder.advance(self._stages[code])
        ]
        stop_stage = [
            [Transition(state, 0, ())] if state == end_state else [] for state in STATES
        ]
        steps += decoder.advance(self.ending() if end_state is None else stop_stage)
        return [edit for step in steps for edit in step.label], sum(
            step.cost for step in steps
        )

    def _steps(self, state: int, role_code: str, fault: str) -> list[Transition]:
        """Return the transitions out of ``state`` for one turn, in tie-breaking order.

        Each transition ends with the edit of its own turn, so no survivor's edit sequence is a
        prefix of another's. Two insertions before a turn are never optimal, and an insertion before
        a deletion can be moved after it at the same cost.
        """
        costs = self._costs
        steps = [Transition(state, costs.delete, (Edit(DELETE),))]
        if fault in (BLANK, DUPLICATE):
            return steps
        penalty = costs.truncated if fault == TRUNCATED else 0
        if state == EMPTY and role_code == "s":
            steps.append(Transition(PROMPTED, penalty, (Edit(KEEP),)))
        for inserted in ((), (Edit(INSERT, _get_expected_turn(state)[0]),)):
            role, target = _get_expected_turn(
                _get_expected_turn(state)[1] if inserted else state
            )
            edit = Edit(KEEP) if role_code == role[0] else Edit(REROLE, role)
            cost = (
                costs.insert * len(inserted)
                + costs.rerole * (edit.kind == REROLE)
                + penalty
            )
            steps.append(Transition(target, cost, (*inserted, edit)))
        return sorted(steps, key=lambda step: [edit.kind for edit in step.label])


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
