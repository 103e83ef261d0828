"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are counted and indexed once. Each label's distinct vectors are hash-partitioned
into shards sized to a task's memory, and each shard's graph is built in a single task. Every vector
then queries every shard of its label. A task loads one graph, calibrates it against brute-force
search by doubling the beam width until the target recall is met, and runs a large group of query
vectors against it. Matches are verified in double precision. A vector with few neighbors emits them
as pairs; one in a dense neighborhood emits counts and a spanning edge instead. The edges from all
tasks are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType

from wordloom.llm.buffers import build_list_array, union_components, lengths_to_offsets
from wordloom.llm.columns import identity
from wordloom.llm.contraction import find_components
from wordloom.llm.hnsw import DEGREE, Layers, build_layers, range_search
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.reuse import materialize

_INITIAL_BEAM_WIDTH = 32
_N_CALIBRATION_QUERIES = 200
# Graph search runs in single precision, so its threshold is relaxed slightly to allow for rounding.
_ROUNDING_TOLERANCE = 1e-4
_HASH_KEY_COLUMNS = ["high", "low"]
# Memory used by an indexed vector: bytes per component, and bytes for its neighbor lists.
_COMPONENT_BYTES, _LINK_BYTES = 16, 8 * DEGREE
# A query vector needs about a quarter of that, so a task can hold this many shards of queries.
_SHARDS_PER_QUERY_GROUP = 4
_ROWS_PER_BATCH = 8192
# A query with more neighbors than this in a shard is dense there: its matches are aggregated.
_MAX_LISTED_NEIGHBORS = 32
_ENDPOINT_COLUMNS = ["node", "vec_id", "n_copies", "shard"]
# Each row is either a matched pair, or a node's aggregated edge count and an id it is connected to.
_MATCH_COLUMNS = [
    *_ENDPOINT_COLUMNS,
    *(f"other_{name}" for name in _ENDPOINT_COLUMNS),
    "n_links",
]


class _Shard(NamedTuple):
    """A shard's double-precision vectors, their norms, their unit vectors and its HNSW layers."""

    vectors: np.ndarray
    lengths: np.ndarray
    units: np.ndarray
    layers: Layers


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    *,
    recall: float = 0.95,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label match if their cosine similarity is at least ``threshold``; pairs below
    it never match. Each graph search is calibrated to reach ``recall`` on a set of probe queries,
    and every pair is searched from both endpoints. ``component_id`` is the smallest id in the
    connected component, and that row is marked ``kept``. A graph and its vectors use about
    ``shard_bytes`` of memory.

    A row has no matches if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never match. Duplicate rows
    match each other. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    vector, label = col("embedding"), col("label")
    is_valid = (
        col("vec_id").isNotNull()
        & label.isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    keyed_df = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, identity(label, vector)).alias("key"),
        identity(label, size(vector)).alias("group"),
        vector,
    )
    index = _build_index(keyed_df.filter(col("key").isNotNull()), shard_bytes)
    edges = materialize(
        _deduplicate_matches(_query_every_shard(index, threshold, recall))
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = zeroifnull("n_links") + col("n_copies") - 1
    degrees = index.join(degrees, "node", "left").filter(n_links > 0)
    degrees = degrees.select(
        *_HASH_KEY_COLUMNS, col("vec_id").alias("node"), n_links.alias("n_links")
    )
    matched_df = attach(
        degrees, find_components(edges.select("vec_id", "other_vec_id")), "node"
    )
    component = coalesce("root", "node", "vec_id")
    return attach(
        keyed_df.select("vec_id", "key.*"), matched_df, _HASH_KEY_COLUMNS
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_index(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Materialize one row per distinct vector, with its shard and its ``links`` in each layer."""
    distinct_vectors = materialize(
        df.groupBy("key", "group", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("n_copies"))
        .select("key.*", "group", "embedding", "vec_id", "n_copies")
        .withColumn("node", monotonically_increasing_id())
    )
    n_bytes = F.sum(size("embedding") * _COMPONENT_BYTES + _LINK_BYTES)
    shard_counts = distinct_vectors.groupBy("group").agg(
        ceil(n_bytes / shard_bytes).alias("n_shards")
    )
    shard = pmod("high", col("n_shards"))
    sharded = join_size_aware(distinct_vectors, shard_counts, "group").withColumn(
        "shard", shard
    )

    def build_graph(nodes: pa.Table) -> pa.Table:
        nodes = _sort_in_graph_order(nodes)
        layers = build_layers(_normalize_vectors(_to_matrix(nodes)).units)[::-1]
        n_layers = sum(np.arange(len(nodes)) < len(layer) for layer in layers)
        links = np.empty((n_layers.sum(), DEGREE), np.int32)
        for level, layer in enumerate(layers):
            links[lengths_to_offsets(n_layers)[: len(layer)] + level] = layer
        return nodes.append_column(
            "links", build_list_array(n_layers * DEGREE, links.ravel())
        )

    schema = sharded.schema.toNullable().add("links", ArrayType(IntegerType()))
    return materialize(
        sharded.groupBy("group", "shard").applyInArrow(build_graph, schema)
    )


def _query_every_shard(index: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Run one search task per graph and query group, and return all matches."""

    def search_shard(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        batches = [np.empty((0, len(_MATCH_COLUMNS)), np.int64)]
        if len(nodes) and len(queries):
            batches += _find_matches(
                _sort_in_graph_order(nodes), queries.sort_by("low"), threshold, recall
            )
        return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(batches).T)))

    def explode_range(end: Column) -> Column:
        return explode(sequence(lit(0), end - 1))

    task_keys = ["group", "host", "lot"]
    n_shards = col("n_shards")
    graphs = index.withColumn(
        "lot", explode_range(ceil(n_shards / _SHARDS_PER_QUERY_GROUP))
    )
    graphs = graphs.withColumn("host", col("shard"))
    queries = index.drop("links").withColumn("host", explode_range(n_shards))
    queries = queries.withColumn("lot", floor(col("shard") / _SHARDS_PER_QUERY_GROUP))
    # Both sides derive from the same DataFrame; toDF re-aliases the columns to avoid ambiguity.
    cogrouped = graphs.groupBy(*task_keys).cogroup(
        queries.toDF(*queries.columns).groupBy(*task_keys)
    )
    return materialize(
        cogrouped.applyInArrow(
            search_shard, ", ".join(f"{n} long" for n in _MATCH_COLUMNS)
        )
    )


def _find_matches(
    nodes: pa.Table, queries: pa.Table, threshold: float, recall: float
) -> Iterator[np.ndarray]:
    """Yield matched pairs (``n_links`` of 0) and, for dense queries, edge counts at both endpoints.

    A dense query counts only neighbors with a higher ``node`` id, and records the shard that the
    count covers in ``other_shard``. Count rows for the shard's own nodes set that column to -1.
    """
    shard = _load_shard(nodes)
    sample = _normalize_vectors(_to_matrix(queries[:_N_CALIBRATION_QUERIES]))
    beam_width = _calibrate_beam_width(sample, shard, threshold, recall)
    shard_rows, query_rows = (
        np.column_stack([side[name] for name in _ENDPOINT_COLUMNS])
        for side in (nodes, queries)
    )
    (shard_nodes, _, shard_copies, _), roots = shard_rows.T, np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        batch = _normalize_vectors(_to_matrix(queries[start : start + _ROWS_PER_BATCH]))
        for query_idx, match_idx in _search(batch, shard, threshold, beam_width):
            is_dense = np.bincount(query_idx)[query_idx] > _MAX_LISTED_NEIGHBORS
            pairs = np.hstack(
                [
                    query_rows[start + query_idx[~is_dense]],
                    shard_rows[match_idx[~is_dense]],
                ]
            )
            yield np.pad(pairs, ((0, 0), (0, 1)))
            for dense_idx in np.unique(query_idx[is_dense]):
                node, _, n_copies, _ = query_row = query_rows[start + dense_idx]
                neighbors = match_idx[
                    (query_idx == dense_idx) & (shard_nodes[match_idx] > node)
                ]
                if len(neighbors):
                    n_links[neighbors] += n_copies
                    roots = union_components(roots, neighbors[1:], neighbors[:-1])
                    yield np.array(
                        [
                            [
                                *query_row,
                                *shard_rows[neighbors[0]],
                                shard_copies[neighbors].sum(),
                            ]
                        ]
                    )
    root_rows = np.column_stack([shard_rows[roots, :-1], np.full(len(nodes), -1)])
    yield np.column_stack([shard_rows, root_rows, n_links])[n_links > 0]


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return ``(node, vec_id, other_vec_id, n_links)``, counting each edge once per endpoint.

    A pair found from both endpoints counts once. It is dropped if the aggregated count of its lower
    endpoint already covers it.
    """
    left, right = (
        struct(*[col(prefix + n).alias(n) for n in _ENDPOINT_COLUMNS])
        for prefix in ("", "other_")
    )
    aggregated = matches.filter(col("n_links") > 0)
    pairs = matches.filter((col("n_links") == 0) & (left != right))
    pairs = pairs.select(
        least(left, right).alias("a"), greatest(left, right).alias("b")
    )
    is_counted = (pairs.a.node == col("node")) & (pairs.b.shard == col("other_shard"))
    covered_shards = aggregated.select("node", "other_shard").toDF(
        "node", "other_shard"
    )
    directed_edges = (
        pairs.distinct()
        .join(covered_shards, is_counted, "left_anti")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    )
    edge_counts = aggregated.select("node", "vec_id", "other_vec_id", "n_links")
    return edge_counts.union(
        directed_edges.select("a.node", "a.vec_id", "b.vec_id", "b.n_copies")
    )


def _calibrate_beam_width(
    queries: _Shard, shard: _Shard, threshold: float, recall: float
) -> int:
    """Double the beam width until it reaches ``recall`` on both sampled and synthetic probes."""
    beam_width = _INITIAL_BEAM_WIDTH
    for probes in _generate_calibration_probes(queries, shard, threshold):
        n_exact = _count_exact_neighbors(probes, shard, threshold)
        while n_exact.any() and beam_width < len(shard.vectors):
            hits = [
                query_idx
                for query_idx, _ in _search(probes, shard, threshold, beam_width)
            ]
            n_found = np.bincount(np.concatenate(hits), minlength=len(n_exact))
            macro_recall = np.mean(n_found[n_exact > 0] / n_exact[n_exact > 0])
            if min(macro_recall, n_found.sum() / n_exact.sum()) >= recall:
                break
            beam_width *= 2
    return beam_width


def _count_exact_neighbors(
    probes: _Shard, shard: _Shard, threshold: float
) -> np.ndarray:
    """Count each probe's neighbors by brute force, scanning the shard in batches."""
    n_neighbors = np.zeros(len(probes.vectors), np.int64)
    for start in range(0, len(shard.vectors), _ROWS_PER_BATCH):
        vectors, norms = (
            values[start : start + _ROWS_PER_BATCH] for values in shard[:2]
        )
        cosines = probes.vectors @ vectors.T / np.outer(probes.lengths, norms)
        n_neighbors += (cosines >= threshold).sum(axis=1)
    return n_neighbors


def _generate_calibration_probes(
    queries: _Shard, shard: _Shard, threshold: float
) -> Iterator[_Shard]:
    """Yield sampled queries, then synthetic probes just within range of sampled shard vectors.

    Few real queries have any neighbor. A synthetic probe always has one, at the similarity that is
    hardest to find.
    """
    rng = np.random.default_rng(0)
    yield _normalize_vectors(rng.permutation(queries.vectors)[:_N_CALIBRATION_QUERIES])
    targets = rng.choice(shard.units, _N_CALIBRATION_QUERIES).astype(np.float64)
    orthogonal = rng.normal(size=targets.shape)
    orthogonal -= targets * np.sum(orthogonal * targets, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-6)
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1)
    yield _normalize_vectors(cosine * targets + np.sqrt(1 - cosine**2) * orthogonal)


def _search(
    queries: _Shard, shard: _Shard, threshold: float, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(query, node)`` pairs from graph search, verified in double precision."""
    min_cosine = threshold - _ROUNDING_TOLERANCE
    for query_idx, node_idx in range_search(
        shard.layers, shard.units, queries.units, min_cosine, beam_width
    ):
        dot_products = np.einsum(
            "ij,ij->i", queries.vectors[query_idx], shard.vectors[node_idx]
        )
        is_match = (
            dot_products / (queries.lengths[query_idx] * shard.lengths[node_idx])
            >= threshold
        )
        yield query_idx[is_match], node_idx[is_match]


def _sort_in_graph_order(nodes: pa.Table) -> pa.Table:
    """Sort by shard, then by hash, for a pseudorandom order that is stable across task retries."""
    return nodes.sort_by([(name, "ascending") for name in ("shard", "low", "high")])


def _to_matrix(nodes: pa.Table) -> np.ndarray:
    values = nodes["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(nodes), -1)


def _normalize_vectors(vectors: np.ndarray) -> _Shard:
    """Rescale the vectors and compute their norms and unit vectors.

    Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    norms = np.linalg.norm(vectors, axis=1)
    return _Shard(vectors, norms, (vectors / norms[:, None]).astype(np.float32), [])


def _load_shard(nodes: pa.Table) -> _Shard:
    link_lists = nodes["links"].combine_chunks()
    links = link_lists.flatten().to_numpy().reshape(-1, DEGREE)
    n_layers = link_lists.value_lengths().to_numpy() // DEGREE
    offsets = lengths_to_offsets(n_layers)[:-1]
    layers = [links[offsets[n_layers > level] + level] for level in range(n_layers[0])]
    return _normalize_vectors(_to_matrix(nodes))._replace(layers=layers[::-1])
