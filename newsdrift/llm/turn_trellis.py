"""Viterbi algorithm for finding the minimum-cost edits to a sequence of conversation turns.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. Each turn is encoded as
one *symbol*: `s`, `u`, `a` or `o` (other) for its role, uppercase if its text is truncated, or `-` if it must be
deleted. A *cost vector* holds the cost of the remaining turns from each state of the grammar.
Adding a constant to a vector does not change the optimal path, so vectors are normalized with `normalize_costs`.
"""

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
MUST_DELETE = "-"

# Indexed by state: the expected role, the state it leads to, and the inserts needed to end the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_EDITS = ("", "II", "I", "")

CostVector = Sequence[float]

# The transfer matrix of a span of turns has one vector per end state: the cost of reaching it from each start state.
IDENTITY_TRANSFER_MATRIX = [
    [0.0 if state == target else inf for state in STATES] for target in STATES
]


class EditCosts(NamedTuple):
    """Cost of each edit; all must be positive. Keeping a turn is free, except for the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """A state transition that consumes one turn. Transitions sort by `cost_to_end`, then by their edit codes."""

    cost_to_end: float
    edits: str
    cost: int
    state: int


class Trellis:
    """Viterbi recurrence for the given edit costs. There are few distinct normalized vectors, so steps are memoized."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.at_end = [float(costs.insert * len(edits)) for edits in CLOSING_EDITS]
        self._steps = {}

    def costs_before(self, symbols: str, costs_after: CostVector) -> CostVector:
        """Return the cost vector before a span of turns, given the vector after it."""
        vector, offset = normalize_costs(costs_after), min(costs_after)
        for symbol in reversed(symbols):
            vector, increment, _ = self._step(symbol, vector)
            offset += increment
        return [cost + offset for cost in vector]

    def trace(
        self, symbols: str, state: int, costs_after: CostVector
    ) -> list[Transition]:
        """Return the minimum-cost path from `state`, one transition per turn, breaking ties by edit code order."""
        vector = normalize_costs(costs_after)
        transitions_by_turn = []
        path = []
        for symbol in reversed(symbols):
            vector, _, transitions = self._step(symbol, vector)
            transitions_by_turn.append(transitions)
        for transitions in reversed(transitions_by_turn):
            path.append(transitions[state])
            state = transitions[state].state
        return path

    def _step(
        self, symbol: str, costs_after: CostVector
    ) -> tuple[CostVector, float, list[Transition]]:
        if (symbol, costs_after) not in self._steps:
            transitions = [
                min(self._moves(symbol, state, costs_after)) for state in STATES
            ]
            min_costs = [transition.cost_to_end for transition in transitions]
            self._steps[symbol, costs_after] = (
                normalize_costs(min_costs),
                min(min_costs),
                transitions,
            )
        return self._steps[symbol, costs_after]

    def _moves(
        self, symbol: str, state: int, costs_after: CostVector
    ) -> Iterator[Transition]:
        truncation_penalty = self.costs.truncated * symbol.isupper()
        # Try at most two inserts: a third would cycle back to the state reached by the first.
        for n_inserts in range(3):
            edits = [("D", self.costs.delete, state)]
            if symbol.lower() == EXPECTED_ROLE[state][0]:
                edits.append(
                    ("K", truncation_penalty, STATE_AFTER_EXPECTED_ROLE[state])
                )
            elif symbol != MUST_DELETE:
                edits.append(
                    (
                        "R",
                        self.costs.rerole + truncation_penalty,
                        STATE_AFTER_EXPECTED_ROLE[state],
                    )
                )
            if symbol.lower() == "s" and state == START:
                edits.append(("K", truncation_penalty, AFTER_SYSTEM))
            for edit_code, cost, target in edits:
                cost += n_inserts * self.costs.insert
                yield Transition(
                    cost + costs_after[target],
                    "I" * n_inserts + edit_code,
                    cost,
                    target,
                )
            state = STATE_AFTER_EXPECTED_ROLE[state]


def normalize_costs(vector: CostVector) -> CostVector:
    """Subtract the minimum cost, so that vectors differing only by a constant become equal."""
    min_cost = min(vector)
    return tuple(cost - min_cost for cost in vector)


def apply_transfer_matrix(
    matrix: Sequence[CostVector], costs_after: CostVector
) -> CostVector:
    """Return the cost vector before the turns that a transfer matrix covers, given the vector after them."""
    return [
        min(matrix[target][state] + costs_after[target] for target in STATES)
        for state in STATES
    ]
