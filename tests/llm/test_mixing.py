"""Tests that mix targets match iterative redistribution and that resampling approximates them."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from tests.llm.support import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_arrow_table, final_plan, create_df
from wordloom.llm import queries
from wordloom.llm.mixing import (
    make_cyclic_weighting,
    mix_sources,
    make_named_weighting,
    plan_mix,
)
from wordloom.llm.tables import SCHEMAS, read_table
from wordloom.plans import joins

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while remaining_weights:
        scale = (sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            name
            for name, weight in remaining_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * scale, 3.0 * sizes[source]
            )
    return targets


def assert_targets(plan, docs: list[tuple]) -> None:
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len((text or "").encode().split())
    expected = [
        (source, sizes[source], target)
        for source, target in compute_expected_targets(sizes).items()
    ]
    assert_same_rows(
        plan.select("source", "source_size", "target").distinct(), expected
    )


def test_sample_targets_match_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "source", "text")
    plan = queries.source_mix(spark, sample_dir)
    assert_targets(plan, collect_rows(docs))
    assert plan.count() == docs.count() and plan.filter("taken > 3 * size").isEmpty()


def test_sampled_word_count_is_aggregated_from_exploded_copies(spark, tmp_path):
    texts = [(n, "b", "w " * n) for n in range(30)] + [(1, None, None)]
    texts += [(None, "a", "no id"), (3, "a", "twice")] * 2
    rows = [(n, text, None, source, None) for n, source, text in texts]
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )
    result = queries.source_mix(spark, str(tmp_path))
    assert "explode(array_repeat(" in final_plan(result)

    plan = plan_mix(
        create_df(spark, texts, DOCS_SCHEMA), make_cyclic_weighting([5, 2, 1])
    )
    expected = collect_rows(
        plan.selectExpr("doc_id", "mix.size * mix.copies", "mix.copies")
    )
    assert {0, 3} <= {copies for _, _, copies in expected}
    assert_same_rows(result.select("doc_id", "taken", "copies"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_copies_match_sampling_rates_with_and_without_broadcast(spark, monkeypatch):
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "b", "c", "é", None], [1, 60, 20, 9, 4, 6], k=6000)
    rows = [(n, source, "w " * rng.randrange(20)) for n, source in enumerate(sources)]
    rows += [
        (None, "a", "no id"),
        (1, "void", None),
        (2, "a", ""),
        *[(3, "b", "twice")] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    weights = make_cyclic_weighting([5, 2, 1])
    plan = plan_mix(docs, weights).select("doc_id", "source", "text", "mix.*")
    assert_targets(plan, rows)
    plan_rows, residuals = collect_rows(plan), {}
    for _, source, _, size, source_size, target, copies in plan_rows:
        rate = target / max(source_size, 1)
        assert math.floor(rate) <= copies <= min(math.ceil(rate), 3)
        residuals[source] = residuals.get(source, target) - size * copies
    assert len(plan_rows) == len(rows) and max(map(abs, residuals.values())) < 900

    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)
    expected = [
        (*row[:3], *CONFLICTING_COLUMN_NAMES)
        for row in plan_rows
        for _ in range(row[-1])
    ]
    assert_same_rows(mix_sources(docs.repartition(5), weights), expected)


def test_supports_named_weights_and_custom_size_column(spark):
    rows = [
        (1, "books", 10),
        (2, "web", 5_000_000_000),
        (3, None, 10),
        (4, "books", None),
    ]
    docs = create_df(spark, rows, "doc_id bigint, source string, n_tokens bigint")
    mixed = mix_sources(
        docs, make_named_weighting({"books": 1}), size="n_tokens", max_rate=2
    )
    assert_same_rows(mixed, [rows[0], rows[3]] * 2)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(
        create_df(spark, rows, DOCS_SCHEMA), make_cyclic_weighting([1])
    ).isEmpty()
