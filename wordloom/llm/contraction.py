"""Connected components for graphs of mostly small clusters, such as those found in deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from wordloom.llm.buffers import union_components
from wordloom.plans.components import connected_components
from wordloom.plans.reuse import materialize, materialize_with_count

_STAR_EDGES_SCHEMA = "node long, root long"


def find_components(edges_df: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Find components like :func:`connected_components`, for edges given as two long id columns.

    Each task first contracts a bounded range of edges into star graphs, replacing all of a node's
    edges to smaller nodes with a single edge. This leaves little work for the global iterations,
    which take several shuffles each. They are skipped entirely if all edges fit in one task.
    """
    canonical_df = edges_df.select(
        least(*edges_df.columns), greatest(*edges_df.columns)
    ).toDF("low", "high")
    distinct_df, n_edges = materialize_with_count(
        canonical_df.filter("low <> high").distinct()
    )
    if n_edges <= edges_per_task:
        return materialize(
            distinct_df.coalesce(1).mapInArrow(_contract_to_stars, _STAR_EDGES_SCHEMA)
        )
    partitioned_df = distinct_df.repartitionByRange(
        math.ceil(n_edges / edges_per_task), "high", "low"
    )
    return connected_components(
        partitioned_df.mapInArrow(_contract_to_stars, _STAR_EDGES_SCHEMA)
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["low"], batch["high"]]) for batch in batches]
    nodes, node_indices = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    roots = union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
