"""Test that repair picks the lexicographically first minimum-cost edit script for any chunking."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from tests.llm import plain
from tests.llm.support import fail_first_task_attempt, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_df
from wordloom.llm.conversation_repair import repair_conversations, build_repair_report
from wordloom.llm.tables import SCHEMAS
from wordloom.llm.turn_grammar import EditCosts, TurnGrammar
from wordloom.plans.reuse import materialize

TURNS_SCHEMA = SCHEMAS["conversations"]
FAULT_BY_CODE = {"": None, "b": "blank", "t": "truncated"}


def generate_turns(
    rng: random.Random, conv_id: int | None, n_turns: int
) -> list[tuple]:
    """Generate synthetic turns covering every fault type, null values and tied turn numbers."""
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "tool",
        "",
        None,
    ]
    texts = [None, "", " \t\x0b", "Same.", "Same.", "é!\n", "\xa0"]
    return [
        (
            conv_id,
            rng.choice([n, n, n, n, n + 2, None]),
            rng.choice(roles),
            rng.choice(
                [
                    f"Turn {n}?",
                    f"Turn {n}. ",
                    f"Turn {n}.",
                    f"Turn {n}",
                    rng.choice(texts),
                ]
            ),
        )
        for n in range(n_turns)
    ]


def compute_expected_report(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (key, *plain.build_repair_report_row(turns, EditCosts()))
        for key, turns in conversations.items()
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 3, 4)]
)
def test_decoder_finds_lexicographically_first_min_cost_script(costs):
    grammar = TurnGrammar(costs)
    rng = random.Random(0)
    symbols = ["s", "u", "a", "x", "ub", "at"]
    cases = [case for n in range(5) for case in product(symbols, repeat=n)]
    cases += [
        rng.choices(rng.sample(symbols, 3), k=rng.randrange(40)) for _ in range(300)
    ]
    for case in cases:
        edits, cost = grammar.cheapest_edits(case)
        turns = [(symbol[0], "", FAULT_BY_CODE[symbol[1:]]) for symbol in case]
        assert (cost, "".join(e.kind for e in edits)) == plain.find_min_cost_repair(
            turns, costs
        )[:2]


def test_decoder_emits_edits_incrementally_but_defers_ties():
    grammar = TurnGrammar(EditCosts())

    def count_unresolved(symbols: list[str]) -> int:
        decoder = grammar.decoder()
        return len(symbols) - sum(
            len(decoder.advance(grammar._stages[symbol])) for symbol in symbols
        )

    assert count_unresolved(["s", *["u", "a", "ub", "u", "u", "at"] * 2000]) < 12
    assert count_unresolved(["a"] * 3001) > 2990
    for n_turns, expected_prefix in [(3000, "RKRK"), (3001, "IKRK")]:
        edits, _ = grammar.cheapest_edits(["a"] * n_turns)
        assert "".join(edit.kind for edit in edits[:4]) == expected_prefix


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("part_bytes", [1 << 30, 9000])
def test_report_matches_reference_with_and_without_chunking(spark, part_bytes):
    rng = random.Random(part_bytes)
    rows = [
        row
        for conv_id in range(200)
        for row in generate_turns(rng, conv_id, rng.randrange(1, 30))
    ]
    rows += generate_turns(rng, None, 300) + rows[:40]
    rows += [(-1, n, "assistant", f"Only me, {n}.") for n in range(201)]
    rows += [(-2, n, "user", "") for n in range(40)]
    rows += [(-3, 0, "user", "long " * 400_000), (-3, 5, "assistant", "Yes.")]
    turns_df = with_conflicting_columns(
        create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    repaired_df = materialize(repair_conversations(turns_df, part_bytes=part_bytes))
    assert_same_rows(build_repair_report(repaired_df), compute_expected_report(rows))
    max_turns_per_part = repaired_df.selectExpr(
        "max(length(replace(audit, 'I')))"
    ).first()[0]
    assert max_turns_per_part == 300 if part_bytes > 9000 else max_turns_per_part <= 9


def test_repaired_turns_record_the_applied_edit(spark):
    # Synthetic conversation.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 2, "user", "Hi?"),
        (1, 3, "user", "Hello."),
        (1, 6, "user", "And"),
    ]
    repaired_df = repair_conversations(
        fail_first_task_attempt(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert collect_rows(repaired_df.selectExpr("audit", "cost", "inline(turns)")) == [
        ("KKDIKR", 8, 0, "system", "Be brief.", "K"),
        ("KKDIKR", 8, 1, "user", "Hi?", "K"),
        ("KKDIKR", 8, None, "assistant", "", "I"),
        ("KKDIKR", 8, 3, "user", "Hello.", "K"),
        ("KKDIKR", 8, 6, "assistant", "And", "R"),
    ]


def test_empty_input_and_invalid_costs(spark):
    assert build_repair_report(
        repair_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError):
        repair_conversations(create_df(spark, [], TURNS_SCHEMA), EditCosts(insert=0))
