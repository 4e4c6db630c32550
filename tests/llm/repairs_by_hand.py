"""Pure-Python reference for conversation repair, using row-by-row dynamic programming instead of search."""

import re
from hashlib import sha256
from itertools import pairwise, product

VALID = re.compile("(s?(ua)+)?")
VALID_SO_FAR = re.compile("s?(ua)*u?")


def detect_faults(rows):
    seen = set()
    for role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def cheapest(rows):
    """Return the minimum ``(cost, audit, repaired rows)`` tuple for the given ``(role, text)`` rows."""

    def select_best_by_last_role(candidates):
        valid_candidates = (
            candidate
            for candidate in candidates
            if VALID_SO_FAR.fullmatch(encode_roles(candidate[2]))
        )
        return {
            encode_roles(candidate[2][-1:]): candidate
            for candidate in sorted(valid_candidates, reverse=True)
        }.values()

    def encode_roles(repaired):
        return "".join(role[:1] or " " for role, _ in repaired)

    def expand_with_insertions(candidates):
        insertions = [
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ]
        for (cost, audit, repaired), new_roles in product(candidates, insertions):
            yield cost + 5 * len(new_roles), audit + "I" * len(new_roles), repaired + [
                (role, "") for role in new_roles
            ]

    candidates = [(0, "", [])]
    for (role, text), fault in zip(rows, detect_faults(rows), strict=True):
        edits = [(2, "D", [])]
        if fault in (None, "truncated"):
            penalty = 5 * bool(fault)
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (1 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = select_best_by_last_role(
            tuple(acc + delta for acc, delta in zip(candidate, edit, strict=True))
            for candidate in expand_with_insertions(candidates)
            for edit in edits
        )
    return min(
        candidate
        for candidate in expand_with_insertions(candidates)
        if VALID.fullmatch(encode_roles(candidate[2]))
    )


def compute_expected_report(turns):
    """Return the report values and repaired transcript digest for one conversation's ``(turn, role, text)`` rows."""
    sorted_turns = sorted(
        turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    rows = [row[1:] for row in sorted_turns]
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    faults, (cost, audit, repaired) = list(detect_faults(rows)), cheapest(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (prev_role, _), (next_role, _) in pairwise(rows)
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
