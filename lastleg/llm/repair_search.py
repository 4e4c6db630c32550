"""Find the minimum-cost edits that give a conversation a valid role order, using iterative-deepening A* (IDA*).

A valid conversation is either empty or an optional system turn followed by one or more user/assistant pairs.
The search (Korf, 1985) is depth-first, tries edits in ASCII order of their one-letter codes, and backtracks when
the cost so far plus a lower bound on the remaining cost exceeds the current bound. The bound is raised until a
path reaches the goal. The first path found has minimum cost, with ties broken in ASCII order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# States of the role-order state machine.
EMPTY, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
# Row fault codes. COPY marks a duplicate of the previous row, including its turn.
SOUND = "-"
TRUNCATED = "t"
UNUSABLE = "x"
COPY = "+"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
_ROLE_TRANSITIONS = {
    (EMPTY, "s"): INSTRUCTED,
    (EMPTY, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}
# Search time is quadratic in the number of steps, so longer inputs are searched in chunks of this size.
SEARCH_STEPS = 32


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    """A state transition that applies a sequence of edits to one step. A step is a row or a run of rows."""

    edits: str
    cost: int
    before: int
    after: int


def build_row_steps(
    initials: str, faults: str, costs: EditCosts
) -> list[Sequence[Move]]:
    """Return each row's moves, given its role initial and fault code. Consecutive rows to delete form one step."""

    def build_step(run: re.Match[str]) -> Sequence[Move]:
        if run[0] in (SOUND, TRUNCATED):
            return _usable_row_moves(initials[run.start()], run[0], costs)
        return _deletion_moves(len(run[0]), costs)

    return [build_step(run) for run in re.finditer(f"[{UNUSABLE}{COPY}]+|.", faults)]


@lru_cache
def closing_step(costs: EditCosts) -> tuple[Move, ...]:
    """Return the moves that end a conversation, all of which transition to ``ANSWERED``."""
    return tuple(
        move._replace(after=ANSWERED)
        for move in _insertion_moves(costs)
        if move.after in (EMPTY, ANSWERED)
    )


def merge_steps(
    steps: Sequence[Sequence[Move]],
    starts: Sequence[int] = STATES,
    goals: Sequence[int] = STATES,
) -> list[Move]:
    """Merge several steps into one, keeping the cheapest move from each start state to each reachable goal state."""
    paths = (
        search.cheapest(start)
        for search in (RepairSearch(steps, goal) for goal in goals)
        for start in starts
    )
    return [_concat_moves(path) for path in paths if path]


def find_cheapest_repair(steps: Sequence[Sequence[Move]]) -> Move:
    """Return the cheapest move spanning a whole conversation. ``steps`` must include the closing step."""
    while len(steps) > SEARCH_STEPS:
        steps = [
            merge_steps(steps[i : i + SEARCH_STEPS])
            for i in range(0, len(steps), SEARCH_STEPS)
        ]
    return merge_steps(steps, [EMPTY], [ANSWERED])[0]


class RepairSearch:
    """IDA* search for paths through the steps that end in a given goal state.

    ``bounds`` is the transposition table: a lower bound on the remaining cost for each step and state. Each entry
    starts as the sum of the remaining steps' cheapest moves and is raised whenever a search from it fails, so a
    state is only revisited with a larger budget.
    """

    def __init__(self, steps: Sequence[Sequence[Move]], goal: int) -> None:
        self._moves: list[list[list[Move]]] = [[[] for _ in STATES] for _ in steps]
        viable_states, min_costs = {goal}, []
        for step, by_state in zip(reversed(steps), reversed(self._moves), strict=True):
            viable_moves = sorted(move for move in step if move.after in viable_states)
            for move in viable_moves:
                by_state[move.before].append(move)
            viable_states = {move.before for move in viable_moves}
            min_costs.append(min((move.cost for move in viable_moves), default=0))
        step_bounds = zip(list(accumulate(min_costs))[::-1], self._moves, strict=True)
        self.bounds = [
            [bound if moves else math.inf for moves in by_state]
            for bound, by_state in step_bounds
        ]
        self.bounds.append([0 if state == goal else math.inf for state in STATES])

    def cheapest(self, start: int) -> list[Move] | None:
        """Raise the bound until a path is found and return it, or return ``None`` if the goal is unreachable."""
        while (bound := self.bounds[0][start]) < math.inf:
            if (path := self._descend(0, start, bound)) is not None:
                return path
        return None

    def _descend(self, depth: int, state: int, budget: float) -> list[Move] | None:
        if depth == len(self._moves):
            return []
        moves = self._moves[depth][state]
        next_bounds = self.bounds[depth + 1]
        for move in moves:
            if move.cost + next_bounds[move.after] <= budget:
                if (
                    suffix := self._descend(depth + 1, move.after, budget - move.cost)
                ) is not None:
                    return [move, *suffix]
        self.bounds[depth][state] = min(
            move.cost + next_bounds[move.after] for move in moves
        )
        return None


def _next_turn_state(state: int) -> int:
    """Return the state after the next user or assistant turn, whichever is valid."""
    return ANSWERED if state == ASKED else ASKED


@lru_cache
def _usable_row_moves(initial: str, fault: str, costs: EditCosts) -> tuple[Move, ...]:
    """Return the moves for a row that can be kept. Cached because there are few distinct inputs."""
    penalty = costs.truncated if fault == TRUNCATED else 0
    moves = _deletion_moves(1, costs)
    for prefix in _insertion_moves(costs):
        moves.append(
            _concat_moves(
                [
                    prefix,
                    Move(
                        REROLE,
                        costs.rerole + penalty,
                        prefix.after,
                        _next_turn_state(prefix.after),
                    ),
                ]
            )
        )
        if (next_state := _ROLE_TRANSITIONS.get((prefix.after, initial))) is not None:
            moves.append(
                _concat_moves([prefix, Move(KEEP, penalty, prefix.after, next_state)])
            )
    return tuple(sorted(moves))


def _deletion_moves(n_rows: int, costs: EditCosts) -> list[Move]:
    edits = DELETE * n_rows
    cost = costs.delete * n_rows
    return [
        Move(prefix.edits + edits, prefix.cost + cost, prefix.before, prefix.after)
        for prefix in _insertion_moves(costs)
    ]


@lru_cache
def _insertion_moves(costs: EditCosts) -> tuple[Move, ...]:
    """Return moves that insert up to two turns at one position. A third would reach the same state as the first."""
    paths = (
        (state, _next_turn_state(state), _next_turn_state(_next_turn_state(state)))
        for state in STATES
    )
    return tuple(
        Move(INSERT * n, costs.insert * n, path[0], after)
        for path in paths
        for n, after in enumerate(path)
    )


def _concat_moves(path: Sequence[Move]) -> Move:
    return Move(
        "".join(move.edits for move in path),
        sum(move.cost for move in path),
        path[0].before,
        path[-1].after,
    )
