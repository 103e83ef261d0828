"""Tests that the reusable query patterns return exact results and spread skewed keys across tasks."""

from __future__ import annotations

import random
import time
from collections import Counter
from contextlib import ExitStack
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import final_plan, create_df
from wordloom.plans import joins
from wordloom.plans.components import connected_components
from wordloom.plans.concurrency import run_concurrently
from wordloom.plans.dot_products import dot_products
from wordloom.plans.joins import attach, filter_by_keys
from wordloom.plans.ranking import add_row_numbers, running_totals, top_k_per_group
from wordloom.plans.reuse import (
    SHUFFLE_CLEANUP_SETTING,
    materialize_with_count,
    eager_shuffle_cleanup,
    shared,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ITEMS_SCHEMA = "key string, item bigint, amount bigint"


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    """Return skewed rows, half of which share one key."""
    rng = random.Random(0)
    item_ids = rng.sample(range(4000), 4000)
    return [
        ("k3" if n % 2 else f"k{rng.randrange(50)}", n, rng.randint(-5, 9))
        for n in item_ids
    ]


def test_running_totals_match_sequential_sum(spark, items):
    sums, expected = Counter(), []
    for key, item, amount in sorted(items):
        sums[key] += amount
        expected.append((key, item, amount, sums[key]))
    totals_df = running_totals(
        create_df(spark, items, ITEMS_SCHEMA), {"sum": col("amount")}, ["item"], ["key"]
    )
    assert collect_rows(totals_df) == expected


def test_add_row_numbers_spreads_skewed_group_across_partitions(spark, items):
    numbered_df = add_row_numbers(
        create_df(spark, items, ITEMS_SCHEMA), "n", ["item"], ["key"]
    )
    partition_sizes = Counter(
        collect_rows(numbered_df.select(spark_partition_id(), col("n") >= 0))
    )
    assert max(partition_sizes.values()) < len(items) / 4


def test_add_row_numbers_is_global_without_group_keys(spark, items):
    numbered_df = add_row_numbers(
        create_df(spark, items, ITEMS_SCHEMA), "n", [desc("item")], start=1
    )
    assert_same_rows(
        numbered_df.select("item", "n"), [(n, 4000 - n) for n in range(4000)]
    )


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_returns_ranked_rows(spark, items, k):
    rank_by_key, expected = Counter(), []
    for row in sorted(items):
        rank_by_key[row[0]] += 1
        expected += [(*row, rank_by_key[row[0]])] * (rank_by_key[row[0]] <= k)
    assert_same_rows(
        top_k_per_group(create_df(spark, items, ITEMS_SCHEMA), ["key"], ["item"], k),
        expected,
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, items):
    plan = final_plan(
        top_k_per_group(create_df(spark, items, ITEMS_SCHEMA), ["key"], ["item"], 3)
    )
    assert "row_number(), 3, Partial" in plan


def test_attach_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(90_000).withColumn("key", expr("IF(id % 3 = 0, -1, id % 1000)"))
    summary_df = df.groupBy("key").count()
    plain_join_df = df.join(summary_df, "key", "left")
    attached_df = attach(df, summary_df, "key")
    assert "skew=true" not in final_plan(plain_join_df)
    assert "skew=true" in final_plan(attached_df)

    top_k_plan = final_plan(top_k_per_group(attached_df, ["key"], ["id"], 1))
    assert "skew=true" in top_k_plan and "row_number(), 1, Partial" in top_k_plan
    with pytest.raises(TypeError):
        attach(df, summary_df.withColumn("key", col("key").cast("int")), "key")


@pytest.mark.parametrize(("max_listed", "joins"), [(2, False), (1, True)])
def test_filter_by_keys_uses_join_only_above_key_limit(spark, max_listed, joins):
    keys_df = create_df(spark, [(3,), (3,), (5,)], "id bigint")
    filtered_df = filter_by_keys(spark.range(10), keys_df, max_listed)
    assert_same_rows(filtered_df, [(3,), (5,)])
    assert ("Join" in final_plan(filtered_df)) == joins


def test_shared_reuses_shuffle_across_branches_with_different_filters(spark):
    def union_branches(df):
        return df.filter("key = 1").select("key").union(df.select("count"))

    counts_df = spark.range(100).groupBy((col("id") % 7).alias("key")).count()
    assert final_plan(union_branches(counts_df)).count("Range (") == 2
    assert final_plan(union_branches(shared(counts_df))).count("Range (") == 1


@pytest.mark.parametrize("n", [0, 10])
def test_materialize_with_count_counts_rows_written_to_checkpoint_dir(spark, n):
    materialized_df, n_rows = materialize_with_count(spark.range(n).distinct())
    assert n_rows == materialized_df.count() == n
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(500, 900)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    expected = [(node, 0) for node in range(1, 300)] + [(2001, 2000), (2002, 2000)]
    expected += [(node, 500) for node in [*range(501, 900), 999]]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_dot_products_of_vectors_with_different_part_counts(spark):
    rng = random.Random(0)
    vectors = {
        f"v:{n}": {f"k{key}": rng.random() for key in rng.sample(range(200), size)}
        for n, size in enumerate([1, 5, 17, 40, 90, 200])
    }
    pairs = list(combinations(vectors, 2))[1:]
    entries = [
        (name, *entry) for name, vector in vectors.items() for entry in vector.items()
    ]
    products_df = dot_products(
        create_df(spark, pairs, "a string, b string"),
        create_df(spark, entries, "vector string, key string, value double"),
        part_size=16,
        parts_per_side=3,
    )
    expected = [
        (
            a,
            b,
            sum(value * vectors[b].get(key, 0.0) for key, value in vectors[a].items()),
        )
        for a, b in pairs
    ]
    assert_same_rows(products_df, expected)


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_join_preserves_columns_that_collide_with_internal_names(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", max_bytes)
    left_df = create_df(spark, [(1, "a"), (2, "b")], "key int, _HASH string")
    joined_df = joins.join_size_aware(
        left_df, create_df(spark, [(1, "c")], "key int, _hash_ string"), "key"
    )
    assert_same_rows(joined_df, [(1, "a", "c"), (2, "b", None)])


@pytest.mark.parametrize("setting", [None, "false"])
def test_eager_shuffle_cleanup_removes_shuffle_files_and_restores_config(
    spark, configure, setting
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    configure({SHUFFLE_CLEANUP_SETTING: setting} if setting else {})
    files_before = list_shuffle_files()
    with eager_shuffle_cleanup(spark):
        materialized_df, _ = materialize_with_count(spark.range(1000).repartition("id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert (
        list_shuffle_files() <= files_before
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == setting
    )
    assert_same_rows(materialized_df, [(n,) for n in range(1000)])


def test_overlapping_cleanup_contexts_restore_config_on_last_exit(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(eager_shuffle_cleanup(spark))
    first.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    second.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
