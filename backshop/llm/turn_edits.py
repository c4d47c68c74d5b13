"""Find the minimum-cost edits that make conversation turns alternate, using run-length dynamic programming.

A conversation is well formed if it is empty, or an optional system turn followed by user/assistant turn pairs.
This is a four-state automaton, so each turn has a 4 x 4 transition cost matrix, and the matrix of a sequence
is the min-plus product of its turns' matrices. A run of n identical turns needs log n cached matrix powers.

Each turn is encoded as a *symbol*, a letter for its role and condition. A *step* is one edit: K keeps a turn,
D deletes it, u and a reassign its role to user or assistant, and U and A insert an empty turn with that role.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import inf
from typing import NamedTuple

from backshop.llm.tasks import memoized

SYMBOLS = "abcdefghijkl"
# A symbol's index in `SYMBOLS` is 3 * role + condition.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, TRUNCATED, UNUSABLE = range(3)

# The automaton's state is the role of the previous turn, or `START_STATE` before the first turn.
START_STATE = 0
_STATES = range(4)

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]

_AUDIT_LETTERS = str.maketrans("uaUA", "RRII")


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _Transition(NamedTuple):
    steps: str
    cost: int
    state: int


def to_audit_string(steps: str) -> str:
    """Convert edit steps to audit codes: K (keep), D (delete), R (rerole) and I (insert)."""
    return steps.translate(_AUDIT_LETTERS)


def closing_costs(costs: EditCosts) -> Vector:
    """Return the cost of ending a conversation in each state."""
    return tuple(costs.insert * len(closing_steps(state)) for state in _STATES)


def closing_steps(state: int) -> str:
    """Return the insertions needed to complete a conversation that ends in `state`."""
    return {SYSTEM: "UA", USER: "A"}.get(state, "")


def transition(symbols: str, costs: EditCosts) -> Matrix:
    """Return the matrix of minimum state-to-state costs for a non-empty sequence of turns."""
    return reduce(
        _min_plus_product,
        (
            _transition_power(symbol, level, costs)
            for symbol, level in _binary_runs(symbols)
        ),
    )


def before(matrix: Matrix, ahead: Vector) -> Vector:
    """Propagate the cost-to-go vector `ahead` backward through a transition matrix.

    Only relative costs affect decisions, so the result is normalized by subtracting its minimum. This leaves
    few distinct vectors, which makes memoization effective.
    """
    totals = [min(map(sum, zip(row, ahead))) for row in matrix]
    return tuple(total - min(totals) for total in totals)


def find_min_cost_steps(
    symbols: str, state: int, ahead: Vector, costs: EditCosts
) -> tuple[str, int]:
    """Return the minimum-cost steps from `state` and the final state, given the cost-to-go `ahead` after the turns.

    Ties are broken by the lexicographically smallest audit string.
    """
    runs, steps = [], []
    for symbol, level in reversed(list(_binary_runs(symbols))):
        runs.append((symbol, level, ahead))
        ahead = _costs_before_run(symbol, level, ahead, costs)
    for symbol, level, ahead in reversed(runs):
        run_steps, state = _reconstruct_steps(symbol, level, state, ahead, costs)
        steps.append(run_steps)
    return "".join(steps), state


def _binary_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split the turns into runs of 2 ** level identical symbols, yielding (symbol, level) pairs."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


@memoized
def _list_transitions(symbol: str, state: int, costs: EditCosts) -> list[_Transition]:
    """List every transition that consumes one turn after up to two insertions, sorted by audit string."""
    role, condition = divmod(SYMBOLS.index(symbol), 3)
    edges = []
    insertions = ""
    penalty = costs.truncated * (condition == TRUNCATED)
    for insertion_cost in (0, costs.insert, 2 * costs.insert):
        expected_role, role_code = (ASSISTANT, "a") if state == USER else (USER, "u")
        edges.append(
            _Transition(insertions + "D", insertion_cost + costs.delete, state)
        )
        if condition != UNUSABLE:
            edges.append(
                _Transition(
                    insertions + role_code,
                    insertion_cost + penalty + costs.rerole,
                    expected_role,
                )
            )
            if role == expected_role or (role, state) == (SYSTEM, START_STATE):
                edges.append(
                    _Transition(insertions + "K", insertion_cost + penalty, role)
                )
        insertions = insertions + role_code.upper()
        state = expected_role
    return sorted(edges, key=lambda edge: to_audit_string(edge.steps))


@memoized
def _transition_power(symbol: str, level: int, costs: EditCosts) -> Matrix:
    """Compute the transition matrix for 2 ** level identical turns by repeated squaring."""
    if level:
        half = _transition_power(symbol, level - 1, costs)
        return _min_plus_product(half, half)

    def min_cost(source: int, target: int) -> float:
        return min(
            (
                edge.cost
                for edge in _list_transitions(symbol, source, costs)
                if edge.state == target
            ),
            default=inf,
        )

    return tuple(
        tuple(min_cost(source, target) for target in _STATES) for source in _STATES
    )


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    return tuple(
        tuple(min(map(sum, zip(row, column))) for column in zip(*second))
        for row in first
    )


@memoized
def _costs_before_run(
    symbol: str, level: int, ahead: Vector, costs: EditCosts
) -> Vector:
    return before(_transition_power(symbol, level, costs), ahead)


@memoized
def _reconstruct_steps(
    symbol: str, level: int, state: int, ahead: Vector, costs: EditCosts
) -> tuple[str, int]:
    """Reconstruct a run's optimal steps recursively, solving the first half against the second half's cost-to-go."""
    if not level:
        best = min(
            _list_transitions(symbol, state, costs),
            key=lambda edge: edge.cost + ahead[edge.state],
        )
        return best.steps, best.state
    first, state = _reconstruct_steps(
        symbol,
        level - 1,
        state,
        _costs_before_run(symbol, level - 1, ahead, costs),
        costs,
    )
    second, state = _reconstruct_steps(symbol, level - 1, state, ahead, costs)
    return first + second, state
