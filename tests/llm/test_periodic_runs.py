"""Tests that suffix-tree run detection matches a brute-force search over all periods."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows
from tests.support.frames import final_plan, create_df
from wordloom.llm.periodic_runs import find_runs, summarize_runs, with_periodic_runs
from wordloom.llm.suffix_tree import SuffixTree

sequence_strategy = st.lists(st.integers(1, 3), min_size=1, max_size=60)


def generate_repetitive_text(rng: random.Random) -> str:
    """Generate text with adjacent, overlapping and nested runs near the minimum run length."""
    words = []
    for _ in range(rng.randrange(1, 4)):
        unit = rng.choices(
            ["a", "A", "é", "b\xa0c", generate_random_text(rng, 1)],
            k=rng.choice([1, 2, 7, 8, 9]),
        )
        unit += words[-rng.randrange(1, 40) :] * (rng.random() < 0.3)
        words += (unit * 40)[: max(24, 3 * len(unit)) + rng.choice([-1, 0, 0, 1, 9])]
        words += generate_random_text(rng, rng.randrange(3)).split()
    return "".join(rng.choice([" ", " ", "\n", " \t\x0b\r\f"]) + word for word in words)


@settings(deadline=None, database=None)
@given(sequence_strategy)
def test_suffix_tree_ranks_and_lcp_lengths_match_brute_force(symbols):
    tree = SuffixTree(np.array(symbols))
    suffixes = [symbols[n:] for n in range(len(symbols) + 1)]
    assert [suffixes[n] for n in np.argsort(tree.ranks)] == sorted(suffixes)
    left, right = np.triu_indices(len(suffixes), 1)
    expected = [
        len(commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(left, right)
    ]
    assert tree.common_lengths(left, right).tolist() == expected


@settings(deadline=None, database=None, max_examples=500)
@given(sequence_strategy, st.integers(1, 8), st.integers(2, 3))
def test_lyndon_root_search_finds_all_runs(symbols, min_length, min_repeats):
    actual = find_runs(np.array(symbols), min_length, min_repeats)
    assert list(map(tuple, actual)) == plain.find_periodic_runs(
        symbols, min_length, min_repeats
    )


def test_run_summary_matches_reference_without_shuffle(spark):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        None,
        "",
        " \n",
        "x " * 30 + "y " * 30,
        fibonacci[-1],
        generate_random_text(rng, 300),
    ]
    texts += [generate_repetitive_text(rng) for _ in range(500)]
    report = summarize_runs(
        with_periodic_runs(create_df(spark, enumerate(texts), DOCS_SCHEMA))
    )
    assert_same_rows(
        report,
        [
            (n, *plain.build_run_report_row(plain.split_words(x)))
            for n, x in enumerate(texts)
        ],
    )
    plan = final_plan(report)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_edge_case_rows_preserve_columns_and_whitespace(spark):
    unit = generate_random_text(random.Random(0), 50_000)
    cases = [
        (None, None, [], None),
        (1, "", [], ""),
        (2, " Title\n\nno  no\tno no\nend\n", [(1, 4, 1)], " Title\n\nno\nend\n"),
        (3, f"{unit}\n{unit}\n{unit} tail", [(0, 150_000, 50_000)], f"{unit} tail"),
    ]
    cases.append(cases[2])
    docs = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases], DOCS_SCHEMA)
    )
    actual = with_periodic_runs(docs.withColumn("runs", docs.text), min_words=4)
    expected = [
        (
            n,
            text,
            *CONFLICTING_COLUMN_NAMES,
            [dict(zip(("start", "length", "period"), x)) for x in runs],
            collapsed,
        )
        for n, text, runs, collapsed in cases
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert summarize_runs(
        with_periodic_runs(create_df(spark, [], DOCS_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError):
        with_periodic_runs(create_df(spark, [], DOCS_SCHEMA), min_repeats=1)
