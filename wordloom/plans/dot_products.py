"""Exact dot products of sparse vectors, for a given list of pairs.

Joining the pairs to the vector entries would shuffle a whole vector for every pair. Instead, pairs
are partitioned into tiles, and each vector is shuffled once per tile that needs it. This matters
when many vectors are near-duplicates and therefore appear in many pairs. Such vectors are
co-located on the same side of a tile, so all pairs within a small group fall into a single tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.partitions import get_shuffle_partitions
from wordloom.plans.reuse import materialize, materialize_with_metric

_TILE_COLUMNS = ["tile_a", "tile_b"]
_CHUNKS_PER_SIDE = 8
# A vector's group ID is the smallest vector ID within this many hops in the graph of pairs.
_GROUPING_HOPS = 4


def dot_products(
    pairs: DataFrame,
    entries: DataFrame,
    part_size: int = 16_384,
    parts_per_side: int = 256,
) -> DataFrame:
    """Return ``(a, b, product)`` for distinct ``pairs`` ``(a, b)`` of sparse vectors.

    ``entries`` has the columns ``(vector, key, value)``. Long vectors are split by key hash into
    parts of about ``part_size`` entries, and each tile has about ``parts_per_side`` parts per side,
    which bounds the input per task. Both inputs are scanned more than once. Keys and values must
    not be null.
    """
    log2_parts = greatest(ceil(log2(count("*") / part_size)), lit(0))
    sizes = entries.groupBy("vector").agg(
        F.pow(2, log2_parts).cast("bigint").alias("n_parts")
    )
    sizes = _with_first_part_id(sizes.join(_assign_groups(pairs), "vector"))
    sizes, n_parts = materialize_with_metric(sizes, F.sum("n_parts"))
    n_sides = math.ceil(
        max(n_parts / parts_per_side, 2 * math.sqrt(get_shuffle_partitions(pairs)))
    )

    parts = (
        join_size_aware(entries, sizes.drop("group"), "vector", "inner").groupBy(
            _part_id("first_part", xxhash64("key"), "n_parts").alias("part")
        )
        # Two parallel arrays take half the space of one array of structs.
        .agg(collect_list("key").alias("keys"), collect_list("value").alias("values"))
    )
    part_pairs = materialize(_build_part_pairs(pairs, sizes, n_sides, parts_per_side))
    side_structs = [
        struct(*_TILE_COLUMNS, col(name).alias("part")) for name in ("part_a", "part_b")
    ]
    tile_assignments = part_pairs.select(inline(array(*side_structs))).distinct()
    # Use the small assignment table as the build side, so the parts are not reshuffled or sorted.
    products = _multiply(
        part_pairs, parts.join(tile_assignments.hint("shuffle_hash"), "part")
    )
    return products.groupBy("a", "b").agg(F.sum("product").alias("product"))


def _assign_groups(pairs: DataFrame) -> DataFrame:
    """Return ``(vector, group)`` for the vectors in ``pairs``. Groups affect only partitioning.

    A pair that spans two groups requires an extra copy of a vector, so group IDs propagate along
    chains of pairs. The hop limit stops a few outlier pairs from merging many dense groups into one
    sparse group.
    """
    edges = (
        pairs.select("a", "b").union(pairs.select("b", "a")).toDF("vector", "partner")
    )
    groups = edges.groupBy("vector").agg(
        F.min(least("vector", "partner")).alias("group")
    )
    for _ in range(_GROUPING_HOPS - 1):
        neighbour_groups = attach(edges, groups.toDF("partner", "group"), "partner")
        groups = neighbour_groups.groupBy("vector").agg(F.min("group").alias("group"))
    return groups


def _with_first_part_id(sizes: DataFrame) -> DataFrame:
    """Assign consecutive IDs to each vector's parts and keep the first as ``first_part``.

    The IDs are non-deterministic, so the caller must materialize the result.
    """
    parts = sizes.withColumn("number", explode(sequence(lit(1), "n_parts")))
    parts_with_ids = parts.withColumn("first_part", monotonically_increasing_id())
    return parts_with_ids.filter(col("number") == 1).drop("number")


def _part_id(first_part: str, index: Column, n_parts: str) -> Column:
    """Return the ID of part ``index`` modulo ``n_parts``. IDs are more compact than vector names."""
    return col(first_part) + pmod(index, n_parts)


def _build_part_pairs(
    pairs: DataFrame, sizes: DataFrame, n_sides: int, parts_per_side: int
) -> DataFrame:
    """Return the pairs of parts that can share a key, each with its assigned tile.

    Part counts are powers of two, so each part of the more finely split vector maps to exactly one
    part of the other. Groups are split into chunks of about an eighth of a tile side. The number of
    tiles for each ``tile_a`` scales with its number of distinct right-hand parts.
    """
    n_chunks = ceil(_CHUNKS_PER_SIDE * F.sum("n_parts") / parts_per_side).alias(
        "n_pieces"
    )
    sizes = attach(sizes, sizes.groupBy("group").agg(n_chunks), "group")
    sizes = sizes.select("vector", "first_part", "n_parts", "group", "n_pieces")
    for side in ("a", "b"):
        side_sizes = sizes.toDF(
            side, f"first_{side}", f"n_{side}", f"group_{side}", f"pieces_{side}"
        )
        pairs = attach(pairs, side_sizes, side, "inner")
    part_indices = sequence(lit(0), greatest("n_a", "n_b") - 1)
    pairs = pairs.withColumn("number", explode(part_indices))
    for side in ("a", "b"):
        part_id = _part_id(f"first_{side}", col("number"), f"n_{side}")
        chunk_hash = xxhash64(
            f"group_{side}", pmod(xxhash64(part_id), f"pieces_{side}")
        )
        pairs = pairs.withColumns(
            {f"part_{side}": part_id, f"piece_{side}": chunk_hash}
        )
    tile_a = pmod("piece_a", lit(n_sides)).alias("tile_a")
    pairs = materialize(pairs.select("a", "b", "part_a", "part_b", tile_a, "piece_b"))
    n_tiles = ceil(count_distinct("part_b") / parts_per_side).alias("n_tiles")
    pairs = attach(pairs, pairs.groupBy("tile_a").agg(n_tiles), "tile_a")
    tile_b = pmod("piece_b", "n_tiles").alias("tile_b")
    return pairs.select("a", "b", "part_a", "part_b", "tile_a", tile_b)


def _multiply(part_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute partial dot products, converting each left part to a dense array once per tile."""

    def multiply_tile(tile_pairs: pa.Table, tile_parts: pa.Table) -> pa.Table:
        offsets = np.cumsum(pc.list_value_length(tile_parts["keys"]))[:-1]
        keys = tile_parts["keys"].combine_chunks().flatten().dictionary_encode()
        indices = np.split(keys.indices.to_numpy(), offsets)
        values = np.split(
            tile_parts["values"].combine_chunks().flatten().to_numpy(), offsets
        )
        left_parts = pc.index_in(tile_pairs["part_a"], tile_parts["part"]).to_numpy()
        right_parts = pc.index_in(tile_pairs["part_b"], tile_parts["part"]).to_numpy()

        dense = np.zeros(len(keys.dictionary))
        products = np.zeros(len(tile_pairs))
        for left in np.unique(left_parts):
            dense[indices[left]] = values[left]
            for row in np.flatnonzero(left_parts == left):
                products[row] = (
                    dense[indices[right_parts[row]]] @ values[right_parts[row]]
                )
            dense[indices[left]] = 0
        return tile_pairs.select(["a", "b"]).append_column("product", [products])

    schema = part_pairs.select("a", "b", lit(0.0).alias("product")).schema
    return (
        part_pairs.groupBy(*_TILE_COLUMNS)
        .cogroup(parts.groupBy(*_TILE_COLUMNS))
        .applyInArrow(multiply_tile, schema)
    )
