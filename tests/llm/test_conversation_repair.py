"""All conversations in these tests are synthetic."""

from itertools import product
from random import Random

import pytest

from lastleg.llm import repair_search
from lastleg.llm.conversation_repair import repair_conversations, hash_transcripts
from lastleg.llm.repair_search import (
    EditCosts,
    find_cheapest_repair,
    closing_step,
    build_row_steps,
)
from lastleg.session import create_literal_df
from tests.llm.repairs_by_hand import VALID, compute_expected_report
from tests.llm.samples import with_clashing_columns


def conversations(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(3)
    return with_clashing_columns(df, "position", "copies", "first", "blank", "cost")


def run_repair_search(role_codes, fault_codes, costs=EditCosts()):
    best = find_cheapest_repair(
        [*build_row_steps(role_codes, fault_codes, costs), closing_step(costs)]
    )
    return best.cost, best.edits


def repair_by_brute_force(role_codes, fault_codes, costs):
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    edit_options = [insertions]
    for role_code, fault_code in zip(role_codes, fault_codes, strict=True):
        penalty = costs.truncated * (fault_code == "t")
        keep_options = [
            (penalty, "K", role_code),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        edit_options += [
            [(costs.delete, "D", ""), *keep_options * (fault_code != "x")],
            insertions,
        ]
    scripts = (zip(*script, strict=True) for script in product(*edit_options))
    return min(
        (sum(step_costs), "".join(edits))
        for step_costs, edits, roles in scripts
        if VALID.fullmatch("".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=1, truncated=1)]
)
def test_search_returns_lexicographically_first_min_cost_script(costs):
    rows = list(product("suax", "-tx"))
    cases = [
        *product(rows, repeat=1),
        *product(rows, repeat=2),
        *Random(0).sample(list(product(rows, repeat=3)), 25),
    ]
    for case in cases:
        role_codes, fault_codes = map("".join, zip(*case, strict=True))
        assert run_repair_search(
            role_codes, fault_codes, costs
        ) == repair_by_brute_force(role_codes, fault_codes, costs)


def test_failed_states_are_not_searched_again(monkeypatch):
    calls = []
    original_descend = repair_search.RepairSearch._descend
    monkeypatch.setattr(
        repair_search.RepairSearch,
        "_descend",
        lambda *args: calls.append(1) or original_descend(*args),
    )
    assert run_repair_search("u" * 31, "-" * 31) == (17, "D" + "KR" * 15)
    assert len(calls) < 2000


def test_repair_matches_reference_on_random_and_large_conversations(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", ""]

    def generate_turn(turn, n_variants):
        texts = [
            f"Line {rng.randrange(n_variants)}{suffix}"
            for suffix in (".", "?\n", "!", ".", "", "\xa0")
        ]
        return (
            rng.choice([turn] * 8 + [turn + 3, None]),
            rng.choice(roles),
            rng.choice([*texts, " \t"]),
        )

    sizes = [*(rng.randint(1, 9) for _ in range(400)), 70, 1500]
    turns_by_conv = {
        conv_id: [generate_turn(turn, 2 * size) for turn in range(size)]
        for conv_id, size in enumerate(sizes)
    }
    for turns in turns_by_conv.values():
        turns += rng.choices(turns, k=len(turns) // 5)
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_conv.items() for turn in turns
    ]
    repair = repair_conversations(conversations(spark, rows))
    result_df = repair.report.join(
        hash_transcripts(repair.turns), "conv_id", "left"
    ).fillna(compute_expected_report([])[-1])
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        conv_id: compute_expected_report(turns_by_conv[conv_id])
        for conv_id in turns_by_conv
    }


def test_repairs_null_duplicate_and_truncated_turns(spark):
    long_text = "Why " * 300_000 + "?"
    rows = [
        (None, 0, "user", "Whose is this?"),
        (1, None, "system", "Be brief."),
        *[(1, 1, "user", long_text)] * 3,
    ]
    rows += [
        (1, 2, None, "Because."),
        (1, 5, "user", "And th"),
        (1, 6, "assistant", None),
        (2, None, None, None),
    ]
    repair = repair_conversations(conversations(spark, rows))
    assert sorted(repair.report.collect()) == [
        (1, 2, 1, 2, 1, 4, 9, "KKDDRDD"),
        (2, 0, 1, 0, 0, 0, 2, "D"),
    ]
    assert sorted(repair.turns.collect()) == [
        (1, 0, "system", "Be brief.", "K", None),
        (1, 1, "user", long_text, "K", 1),
        (1, 2, "assistant", "Because.", "R", 2),
    ]


def test_inserts_missing_turns_when_insert_cost_is_low(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Bye.")]
    assert sorted(
        repair_conversations(
            conversations(spark, rows), EditCosts(3, 3, 1, 0)
        ).turns.collect()
    ) == [
        (1, 0, "user", "", "I", None),
        (1, 1, "assistant", "Hello.", "K", 0),
        (1, 2, "user", "Bye.", "K", 1),
        (1, 3, "assistant", "", "I", None),
    ]


def test_empty_input(spark):
    repair = repair_conversations(conversations(spark, []))
    assert repair.report.isEmpty() and hash_transcripts(repair.turns).isEmpty()
