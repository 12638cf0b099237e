"""Minimum-cost edits that make a conversation's roles alternate, using sequence alignment.

The role initials of a valid conversation match ``(s?(ua)+)?``, so there is at most one valid target
sequence per length. Turns are aligned to each target with the Wagner-Fischer algorithm, closest
lengths first. The best cost so far prunes distant lengths and restricts each DP table to the
diagonals reachable within that cost (Ukkonen, "Algorithms for approximate string matching", 1985).

Turns are encoded as a *pattern* with one letter per turn: ``s``, ``u``, ``a``, or ``o`` for any other
role; upper case if the text is truncated; ``x`` if the turn must be deleted. An *edit script* has one
letter per edit: Keep, Rerole, Delete or Insert. Cost ties are broken by the scripts' ASCII order.

The grammar's only *state* is the last speaker, or that nobody has spoken yet. Long conversations
are therefore aligned in segments, for every pair of start and end states, and the segments are
combined into a result that is still optimal.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from math import inf

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3
OTHER_ROLE, UNUSABLE = "ox"
START, END = "^$"

# (cost, edit script). Tuple ordering matches the ranking of repairs.
Repair = tuple[float, str]
# (start state, end state, repair cost) for one part of a conversation.
Transition = tuple[str, str, int]

_STATES = START + "sua"
_INFEASIBLE_REPAIR = (inf, "")
_SEGMENT_LENGTH = 16


class TurnAligner:
    """Computes repairs, keeping segment alignments in an LRU cache."""

    def __init__(self) -> None:
        self._aligned = lru_cache(2**16)(align_to_targets)

    def repair(self, pattern: str, before: str = START, after: str = END) -> Repair:
        """Return the minimum-cost repair from state ``before`` to state ``after``."""
        turns, best_by_state = pattern.replace(UNUSABLE, ""), {before: (0, "")}
        *leading, last = [
            turns[i : i + _SEGMENT_LENGTH]
            for i in range(0, len(turns) or 1, _SEGMENT_LENGTH)
        ]
        for segment in leading:
            best_by_state = {
                state: self._extended(best_by_state, segment, state)
                for state in _STATES
            }
        cost, script = self._extended(best_by_state, last, after)
        if cost == inf:
            return _INFEASIBLE_REPAIR
        # Deletions sort before insertions, so place each deletion as early as possible.
        steps = iter(re.findall(f"{INSERT}*[^{INSERT}]|{INSERT}+", script))
        edits = [DELETE if turn == UNUSABLE else next(steps) for turn in pattern]
        return cost + DELETE_COST * pattern.count(UNUSABLE), "".join([*edits, *steps])

    def passages(self, pattern: str) -> list[Transition]:
        """Return the feasible transitions for one part of a conversation, sorted by edit script.

        An insertion between two parts is assigned to the later one. No script is then a prefix of
        another in the same part, so :func:`find_boundary_states` can break ties by this order alone.
        """
        candidates = []
        for before in _STATES:
            for after in _STATES + END:
                cost, script = self.repair(pattern, before, after)
                if cost < inf and (after == END or not script.endswith(INSERT)):
                    candidates.append((script, before, after, cost))
        return [candidate[1:] for candidate in sorted(candidates)]

    def _extended(
        self, best_by_state: dict[str, Repair], segment: str, after: str
    ) -> Repair:
        best = _INFEASIBLE_REPAIR
        for state, (cost, script) in best_by_state.items():
            if cost <= best[0] and cost < inf:
                segment_cost, segment_script = self._aligned(segment, state, after)
                best = min(best, (cost + segment_cost, script + segment_script))
        return best


def find_boundary_states(parts: Sequence[Sequence[Transition]]) -> str:
    """Return the state at each part boundary in the optimal repair of a whole conversation."""
    suffix_costs = [{END: 0}]
    for transitions in reversed(parts):
        costs = dict.fromkeys(_STATES, inf)
        for before, after, cost in transitions:
            costs[before] = min(costs[before], cost + suffix_costs[-1].get(after, inf))
        suffix_costs.append(costs)
    states = [START]
    for transitions in parts:
        remaining = suffix_costs.pop()[states[-1]]
        outgoing = [
            (after, cost) for before, after, cost in transitions if before == states[-1]
        ]
        states.append(
            next(
                after
                for after, cost in outgoing
                if suffix_costs[-1].get(after) == remaining - cost
            )
        )
    return "".join(states)


def align_to_targets(turns: str, before: str = START, after: str = END) -> Repair:
    """Return the best alignment of usable ``turns`` to a target of any length between two states."""
    base_cost = TRUNCATED_COST * sum(map(str.isupper, turns))
    extra_delete_costs = sorted(
        DELETE_COST - TRUNCATED_COST * turn.isupper() for turn in turns
    )
    # Minimum extra cost of shifting a path by a given number of diagonals.
    shift_costs = {
        -count: cost
        for count, cost in enumerate(accumulate(extra_delete_costs, initial=0))
    }
    shift_costs |= {
        count: INSERT_COST * count for count in range(1, 2 * len(turns) + 3)
    }

    def lower_bound(target: str, diagonal: int = 0) -> int:
        return (
            base_cost
            + shift_costs[diagonal]
            + shift_costs[len(target) - len(turns) - diagonal]
        )

    def align_within(target: str, max_cost: float) -> Repair:
        band = [
            d
            for d in range(-len(turns), len(target) + 1)
            if lower_bound(target, d) <= max_cost
        ]
        return _align_banded(turns, target, band[0], band[-1])

    targets = sorted(_iter_target_sequences(turns, before, after), key=lower_bound)
    if not targets:
        return _INFEASIBLE_REPAIR
    best = align_within(targets[0], lower_bound(targets[0]))
    for target in targets:
        if lower_bound(target) > best[0]:
            break
        best = min(best, align_within(target, best[0]))
    return best


def _iter_target_sequences(turns: str, before: str, after: str) -> Iterator[str]:
    """Yield valid role sequences between two states. Edits can keep a system turn but not create one."""
    prefixes = ("", "s") if before == START and "s" in turns.lower() else ("",)
    alternation = ("au" if before == "u" else "ua") * (len(turns) + 1)
    for prefix in prefixes:
        for length in range(len(prefix), len(alternation) + 1):
            target = (prefix + alternation)[:length]
            if (before + target)[-1] in (START + "a" if after == END else after):
                yield target


def _align_banded(
    turns: str, target: str, min_diagonal: int, max_diagonal: int
) -> Repair:
    """Fill the DP table from ``min_diagonal`` to ``max_diagonal`` and trace the best path.

    The table is filled backwards from the ends of both strings, so each cell stores its best first edit.
    """
    cell = (len(turns), len(target))
    table = {cell: (0, "", None)}
    for row in reversed(range(len(turns) + 1)):
        turn = turns[row : row + 1]
        keep_cost = TRUNCATED_COST * turn.isupper()
        for column in reversed(
            range(max(row + min_diagonal, 0), min(row + max_diagonal, len(target)) + 1)
        ):
            target_role = target[column : column + 1]
            diagonal = (row + 1, column + 1)
            moves = [(DELETE_COST, DELETE, (row + 1, column))]
            if target_role == turn.lower():
                moves.append((keep_cost, KEEP, diagonal))
            if target_role != "s":
                moves.append((INSERT_COST, INSERT, (row, column + 1)))
                moves.append((keep_cost + REROLE_COST, REROLE, diagonal))
            paths = [
                (cost + table[dest][0], edit, dest)
                for cost, edit, dest in moves
                if dest in table
            ]
            if paths:
                table[row, column] = min(paths)
    if (0, 0) not in table:
        return _INFEASIBLE_REPAIR
    script, cell = [], (0, 0)
    while cell:
        _, edit, cell = table[cell]
        script.append(edit)
    return table[0, 0][0], "".join(script)
