"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's
size rather than with its diameter, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from wordloom.plans.joins import attach
from wordloom.plans.reuse import materialize, shared
from wordloom.sources.scratch import rotating_scratch_paths


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; ``root`` is a component's smallest node.

    Roots and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edge_list.columns
    edges = _build_edges(edge_list, greatest(src_col, dst_col), least(src_col, dst_col))
    scratch_paths = rotating_scratch_paths(edge_list.sparkSession)
    edges = materialize(edges.distinct(), next(scratch_paths))
    while not _is_star_forest(edges):
        next_edges = _apply_small_star(shared(_apply_large_star(edges)))
        edges = materialize(next_edges, next(scratch_paths))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _build_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return df.filter(high != low).select(high.alias("high"), low.alias("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = attach(edges, min_neighbours, "low")
    return _build_edges(joined, col("high"), coalesce("smallest", "low")).distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = _find_min_neighbours(edges)
    neighbour_edges = _build_edges(
        attach(edges, min_neighbours, "high"), col("low"), col("smallest")
    )
    return neighbour_edges.union(
        _build_edges(min_neighbours, col("high"), col("smallest"))
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
