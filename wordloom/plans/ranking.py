"""Ranking and running totals that avoid sorting an entire group in a single task."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    collect_set,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from wordloom.plans.reuse import materialize_with_metric

SortOrder = Sequence[Column | str]


def order_by_score(tiebreaker: str) -> list[Column]:
    """Order by ``score`` descending, rounded to six decimals to ignore summation-order error."""
    return [F.round("score", 6).desc(), asc(tiebreaker)]


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a 1-based ``rank``, avoiding a full sort."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    When ``k`` is within the window group limit threshold, Spark also applies the rank filter
    before the shuffle, so each task shuffles at most ``k`` rows per group regardless of group size.
    Larger values of ``k`` fall back to :func:`add_row_numbers`.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        group_window = Window.partitionBy(*by).orderBy(*order)
        ranked_df = df.withColumn("rank", row_number().over(group_window))
    else:
        ranked_df = add_row_numbers(df, "rank", order, by, start=1)
    return ranked_df.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def add_row_numbers(
    df: DataFrame, name: str, order: SortOrder, by: Sequence[str] = (), start: int = 0
) -> DataFrame:
    """Add consecutive row numbers per group, sorted by ``order`` and beginning at ``start``."""
    numbered_df = running_totals(df, {name: lit(1)}, order, by)
    return numbered_df.withColumn(name, F.col(name) + (start - 1))


def add_row_numbers_by_range(
    df: DataFrame, name: str, order: SortOrder, by: str
) -> DataFrame:
    """Add 0-based row numbers like :func:`add_row_numbers`, for tables too large to shuffle twice.

    Each range partition is sorted, numbered and written to a file by a single task. The offsets for
    groups that span partitions come from a metric observed during that write, so the result scans
    the files only once. The string column ``by`` must not be null.
    """

    def number_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, offset = None, 0
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            keys, indices = batch[by], np.arange(len(batch))
            is_start = np.r_[
                False, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            ]
            group_starts = np.where(
                is_start, indices, -offset if keys[0] == last_key else 0
            )
            row_nums = indices - np.maximum.accumulate(group_starts)
            last_key, offset = keys[-1], row_nums[-1] + 1
            is_last = pa.array((indices == indices[-1]) & (next_batch is None))
            yield batch.append_column(name, pa.array(row_nums)).append_column(
                "_is_last", is_last
            )

    sorted_df = df.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    schema = df.withColumns(
        {name: lit(None).cast("bigint"), "_is_last": lit(True)}
    ).schema
    numbered_df = sorted_df.mapInArrow(number_partition, schema).withColumn(
        "_range", spark_partition_id()
    )

    # Hex-encode the keys so they round-trip through the driver even if they are not valid UTF-8.
    last_row = when(F.col("_is_last"), struct("_range", F.hex(by), name))
    local_df, last_rows = materialize_with_metric(numbered_df, collect_set(last_row))
    offsets_df = df.sparkSession.createDataFrame(
        _compute_range_offsets(last_rows or [])
    )
    offsets_df = offsets_df.select(
        "_range", unhex("key").cast("string").alias(by), "_carry"
    )
    joined_df = local_df.join(broadcast(offsets_df), ["_range", by], "left")
    return joined_df.select(
        *df.columns, (F.col(name) + zeroifnull("_carry")).alias(name)
    )


def _compute_range_offsets(last_rows: list[Row]) -> pa.Table:
    """Compute ``(_range, key, _carry)`` offsets from each partition's last row.

    ``last_rows`` holds ``(range, key, row number)`` tuples. Only a partition's last group can
    continue into the next one, so the result has at most one row per partition.
    """
    row_counts, offsets = Counter(), []
    for (_, key, last_row_num), (next_range, _, _) in pairwise(sorted(last_rows)):
        row_counts[key] += last_row_num + 1
        offsets.append({"_range": next_range, "key": key, "_carry": row_counts[key]})
    schema = pa.schema({"_range": pa.int32(), "key": pa.string(), "_carry": pa.int64()})
    return pa.Table.from_pylist(offsets, schema)


def running_totals(
    df: DataFrame,
    values: dict[str, Column],
    order: SortOrder,
    by: Sequence[str] = (),
    *,
    total: Callable[[Column], Column] = F.sum,
    add: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add an inclusive running total column for each name and expression in ``values``.

    Rows are range-partitioned on ``by`` and ``order``, so a large group is spread over many
    similarly sized partitions. Each partition computes local running totals, then adds its first
    group's offset from the preceding partitions. ``total`` and ``add`` can be any aggregate and its
    matching merge function. The ``by`` columns must not be null. The output has one sorted
    partition per range.
    """
    ranged_df = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df, max_range_id = materialize_with_metric(ranged_df, F.max("_range"))
    offset_cols = {name: f"_carry_{name}" for name in values}

    # This window holds at most one row per range partition for each group.
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy("_range", *by)
        .agg(*[total(value).alias(offset_cols[name]) for name, value in values.items()])
        .withColumns(
            {col: total(F.col(col)).over(preceding) for col in offset_cols.values()}
        )
        .withColumn("_earlier_ranges", count("*").over(preceding))
        .filter(F.col("_earlier_ranges") > 0)
    )

    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_df = ranged_df.repartitionById(max_range_id + 1, "_range").withColumns(
        {name: total(value).over(running_window) for name, value in values.items()}
    )

    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    joined_df = local_df.join(broadcast(offsets_df), ["_range", *by], "left")
    global_totals = {
        name: coalesce(add(F.col(offset_col), F.col(name)), name, offset_col)
        for name, offset_col in offset_cols.items()
    }
    return joined_df.withColumns(global_totals).select(*df.columns, *values)
