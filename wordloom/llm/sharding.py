"""Shuffle a table into shards with equal row counts, using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly
random permutation of the table, and the shards are equal-sized ranges of that permutation. Rows
cross the network once, and only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    col,
    concat,
    count,
    element_at,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField

from wordloom.llm.columns import (
    column,
    with_column_evaluated_once,
    identity,
    replicate_rows,
)
from wordloom.plans.joins import join_size_aware
from wordloom.plans.reuse import materialize

# Per-row overhead in a sort buffer. It also bounds the number of rows per bucket.
_ROW_OVERHEAD_BYTES = 128
_HALF_BITS = 32
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1


def write_shuffled_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """Write ``df`` in random order to the new ``output_dir`` and return a scan of the result.

    Adds ``shard`` and ``slot``, the row's consecutive 0-based position in its shard, replacing any
    input columns with those names. Shard ``k`` is the partition directory ``shard=k``, whose
    Parquet files hold its rows in order. Shard row counts differ by at most one.

    The order depends on row content and the arguments, not on partitioning. Nulls and empty values
    are preserved, duplicate rows each get a slot, and a row larger than ``bucket_bytes`` only
    enlarges its bucket. Empty input produces a directory with no shards.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    df = df.drop("shard", "slot")
    hashable_cols = [_to_hashable_column(field) for field in df.schema]
    records = df.select(
        identity(*hashable_cols, seed=seed).alias("ticket"),
        sum(
            (zeroifnull(octet_length(c)) for c in hashable_cols),
            lit(_ROW_OVERHEAD_BYTES),
        ).alias("size"),
        struct("*").alias("row"),
    )
    key_stats = materialize(
        records.groupBy("ticket").agg(
            count("*").alias("n_rows"), F.sum("size").alias("size")
        )
    )
    n_rows, n_bytes = key_stats.select(F.sum("n_rows"), F.sum("size")).fillna(0).first()
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))
    records, key_stats = _salt_duplicate_rows(records, key_stats, bucket_bytes // 8)

    bucket = pmod("ticket.high", lit(n_buckets)).cast("int").alias("bucket")
    bucketed_df = records.select(bucket, "ticket", "row").repartitionById(
        n_buckets, "bucket"
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("ticket.low", "ticket.high")
    )
    bucket_offsets = _compute_bucket_offsets(
        key_stats.groupBy(bucket).agg(F.sum("n_rows").alias("n_rows")), n_buckets
    )
    position = col("rows_before") + element_at("places", col("arrival"))
    positioned_df = (
        bucketed_df.withColumn("arrival", row_number)
        .join(
            with_fisher_yates_permutation(bucket_offsets, seed).hint("shuffle_hash"),
            "bucket",
        )
        .select("row", position.alias("at"))
    )

    total = max(n_rows, 1)
    shard = _integer_divide(col("at") * n_shards, total)
    slot = col("at") - _integer_divide(shard * total + (n_shards - 1), n_shards)
    sharded_df = positioned_df.select(
        "row.*", slot.alias("slot"), shard.cast("int").alias("shard")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def with_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add the array ``places``, holding each row's shuffled position, to ``(bucket, n_rows)``.

    Step ``i`` of the shuffle swaps row ``i`` with the row at a position drawn from ``0..i``.
    Swapping would copy Spark's immutable arrays, so the same permutation is derived from the drawn
    indices instead. A row moves to the position it drew, and the next step ``s`` that draws that
    position moves it to position ``s``. These chains of moves are resolved by pointer doubling, in
    O(n log n) per bucket.
    """
    steps = sequence(lit(0).cast("long"), col("n_rows") - 1)
    sorted_swaps = col("by_place")
    chain_ends = col("ends")

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, _HALF_BITS) + low

    def get_high(packed: Column) -> Column:
        return shiftright(packed, _HALF_BITS)

    def get_low(packed: Column) -> Column:
        return packed.bitwiseAND(_LOW_HALF_MASK)

    def get_destination(swap: Column) -> Column:
        """Return the new position of the row this swap displaces. A sentinel leaves it in place."""
        return (
            when(get_low(swap) == _LOW_HALF_MASK, get_high(swap))
            .otherwise(get_low(swap))
            .cast("int")
        )

    def is_first_later_swap(swap: Column, index: Column) -> Column:
        self_swap = pack(get_high(swap), get_high(swap))
        return (swap > self_swap) & (
            (index == 0) | (get(sorted_swaps, index - 1) <= self_swap)
        )

    def get_final_position(swap: Column, index: Column) -> Column:
        next_swap = get(sorted_swaps, index + 1)
        chain_end = get(chain_ends, get_destination(next_swap))
        is_last_swap = get_low(next_swap) == _LOW_HALF_MASK
        return when(
            get_low(swap) != _LOW_HALF_MASK,
            pack(
                get_low(swap), when(is_last_swap, get_high(swap)).otherwise(chain_end)
            ),
        )

    # Packed (position, step) for every swap, plus a sentinel per position that sorts after its swaps.
    swaps = concat(
        transform(
            steps, lambda step: pack(draw_swap_index(col("bucket"), step, seed), step)
        ),
        transform(steps, lambda position: pack(position, lit(_LOW_HALF_MASK))),
    )
    chain_ends_expr = aggregate(
        sequence(lit(0), log2("n_rows").cast("int")),
        transform(F.filter(sorted_swaps, is_first_later_swap), get_destination),
        lambda pointers, _: transform(
            pointers, lambda position: get(pointers, position)
        ),
    )
    positions_by_step = sort_array(
        array_compact(transform(sorted_swaps, get_final_position))
    )
    buckets = with_column_evaluated_once(buckets, "by_place", sort_array(swaps))
    buckets = with_column_evaluated_once(buckets, "ends", chain_ends_expr)
    return buckets.withColumn("places", transform(positions_by_step, get_low)).drop(
        "by_place", "ends"
    )


def draw_swap_index(bucket: Column, step: Column, seed: int) -> Column:
    """Return the pseudorandom swap index in ``[0, step]`` for this step of a bucket's shuffle."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1)


def _compute_bucket_offsets(bucket_sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add each bucket's starting offset, ``rows_before``, and repartition by bucket.

    The unpartitioned window processes only one row per bucket.
    """
    preceding_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_sizes.withColumn(
        "rows_before", zeroifnull(F.sum("n_rows").over(preceding_window))
    )
    return offsets.repartitionById(n_buckets, "bucket")


def _salt_duplicate_rows(
    records: DataFrame, key_stats: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the hash key (``ticket``) of each copy of a row duplicated enough to skew a bucket."""
    is_skewed = (col("n_rows") > 1) & (col("size") > max_bytes)
    skewed_keys = key_stats.filter(is_skewed).select("ticket", "n_rows")
    if skewed_keys.isEmpty():
        return records, key_stats

    def replicate_with_salt(df: DataFrame) -> DataFrame:
        copies = replicate_rows(df, "n_rows", "copy", "ticket")
        return copies.withColumn("ticket", identity(col("ticket"), col("copy")))

    joined_df = join_size_aware(records.drop("size"), skewed_keys, "ticket")
    skewed_df = joined_df.filter(col("n_rows").isNotNull()).dropDuplicates(["ticket"])
    unskewed_df = joined_df.filter(col("n_rows").isNull())
    salted_key_counts = replicate_with_salt(skewed_keys).select("ticket", lit(1))
    return (
        unskewed_df.select("ticket", "row").union(
            replicate_with_salt(skewed_df).select("ticket", "row")
        ),
        key_stats.filter(~is_skewed)
        .select("ticket", "n_rows")
        .union(salted_key_counts),
    )


def _to_hashable_column(field: StructField) -> Column:
    """Return the column as string or binary, so that any type can be hashed and measured."""
    value = column(field.name)
    return value if isinstance(field.dataType, BinaryType) else value.cast("string")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
