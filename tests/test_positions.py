"""Tests for batched building and compact storage of the positional index. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import collect_rows
from tests.support.frames import final_plan, create_df
from tests.test_growth import NUMBERED_LINES_SCHEMA, record_calls
from wordloom.jobs.typed_indexes import store_positional_index
from wordloom.operators import positions


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_positions_continue_across_batches_without_sorting_occurrences(
    spark, configure, monkeypatch, large_types
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.execution.arrow.useLargeVarTypes": large_types,
        }
    )
    rng = random.Random(0)
    texts = [None, "", " ", "a", "剑 a\t剑", "b a b a A"]
    rows = [(file_id, n, rng.choice(texts)) for file_id in (1, 2) for n in range(40)]
    rows += [(3, n, None) for n in range(7)]
    expected_positions = defaultdict(list)
    token_counts = Counter()
    for file_id, _, text in rows:
        for word in (text or "").split():
            expected_positions[word, file_id].append(str(token_counts[file_id]))
            token_counts[file_id] += 1

    plans = record_calls(monkeypatch, positions, "materialize", final_plan)
    index_df = positions.build_positional_index(
        create_df(spark, rows[::-1] + rows[:9], NUMBERED_LINES_SCHEMA), 512
    )
    assert collect_rows(index_df) == sorted(
        (*key, len(offsets), ",".join(offsets))
        for key, offsets in expected_positions.items()
    )
    assert "explode" not in plans[0] and "collect_list" not in plans[0]


def test_stored_positions_compress_to_under_half_their_text_size(spark, warehouse):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(300)]
    rows = [(1, n, " ".join(rng.choices(words, k=50))) for n in range(2000)]
    store_positional_index(
        warehouse, create_df(spark, rows, NUMBERED_LINES_SCHEMA), "t"
    )
    files = list(Path(warehouse.keyed_table("t").folder).rglob("part-*"))
    n_chars = sum(map(len, pq.read_table(files)["positions"].to_pylist()))
    assert sum(file.stat().st_size for file in files) < n_chars / 2
    assert spark.conf.get("spark.sql.parquet.compression.codec", None) is None
