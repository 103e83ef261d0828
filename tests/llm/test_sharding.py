"""Tests that shards contain every row exactly once, ordered by a seeded Fisher-Yates shuffle."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, lit, sequence, transform

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_df
from wordloom.llm import queries
from wordloom.llm.sharding import (
    with_fisher_yates_permutation,
    draw_swap_index,
    write_shuffled_shards,
)
from wordloom.llm.tables import read_table


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = [sum(shard == n for shard, _ in assignments) for n in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_permutation_matches_sequential_fisher_yates(spark):
    sizes = [*range(1, 40), 64, 1000]
    buckets = create_df(spark, enumerate(sizes), "bucket int, n_rows bigint")
    steps = sequence(lit(0).cast("long"), col("n_rows") - 1)
    swap_indices_col = transform(
        steps, lambda step: draw_swap_index(col("bucket"), step, 7)
    )
    for swap_indices, positions in collect_rows(
        with_fisher_yates_permutation(buckets, 7).select(swap_indices_col, "places")
    ):
        order = list(range(len(swap_indices)))
        for step, swap_index in enumerate(swap_indices):
            order[step], order[swap_index] = order[swap_index], order[step]
        assert positions == np.argsort(order).tolist()


def test_sample_shards_are_balanced_and_shuffled(spark, sample_dir):
    result = queries.shuffled_shards(spark, sample_dir).toArrow()
    texts = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert_same_rows(result.select(["doc_id", "size", "text_crc32"]), expected)
    assert_shards_balanced_and_contiguous(
        collect_rows(result.select(["shard", "slot"])), 16
    )
    for column in ("shard", "slot"):
        assert abs(np.corrcoef(result["doc_id"], result[column])[0, 1]) < 0.1


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    df = spark.range(200).withColumn("tags", create_map("id", "id"))
    cases = [(df, 1), (df.repartition(3), 1), (df, 2)]
    baseline, repartitioned, reseeded = [
        sorted(
            collect_rows(
                write_shuffled_shards(input_df, f"{tmp_path}/{n}", 3, seed=seed).drop(
                    "tags"
                )
            )
        )
        for n, (input_df, seed) in enumerate(cases)
    ]
    assert baseline == repartitioned != reseeded
    files = sorted((tmp_path / "0" / "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(67))


def test_preserves_edge_case_rows_and_spreads_duplicates_across_files(spark, tmp_path):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 100_000),
        (2, "other"),
        *[(3, "same")] * 300,
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "shard", lit("stale")
    )
    shards = write_shuffled_shards(
        docs, str(tmp_path / "shards"), 2, bucket_bytes=20_000
    )
    assert_same_rows(
        shards.drop("shard", "slot"),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    )
    assert_shards_balanced_and_contiguous(
        collect_rows(shards.select("shard", "slot")), 2
    )
    assert (
        max(Counter(collect_rows(shards.select("_metadata.file_name"))).values()) < 60
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shuffled_shards(
        create_df(spark, [], DOCS_SCHEMA), str(tmp_path / "shards"), 4
    )
    assert shards.columns == ["doc_id", "text", "slot", "shard"] and shards.isEmpty()
