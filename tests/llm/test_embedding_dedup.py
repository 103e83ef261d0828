"""Test that HNSW search has high recall against brute force and returns no false positives."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support.comparing import assert_same_rows
from tests.support.frames import create_df
from wordloom.llm import embedding_dedup, hnsw, queries
from wordloom.llm.embedding_dedup import find_near_duplicate_vectors
from wordloom.llm.tables import SCHEMAS, read_table

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]


def generate_test_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate isolated vectors, near-threshold pairs, a dense cluster and many exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32))
    near_duplicates = base_vectors[:500] + 0.38 * rng.normal(size=(500, 32))
    cluster = base_vectors[-1] + 0.2 * rng.normal(size=(400, 32))
    vectors = np.vstack(
        [base_vectors, near_duplicates, cluster, np.tile(cluster[0], (300, 1))]
    ).astype(np.float32)
    return rng.permutation(vectors), rng.choice(2, len(vectors), p=[0.9, 0.1])


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = compute_component_ids(
        range(len(unit_vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    return adjacency.sum(axis=1), np.array(list(component_ids.values()))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("shard_rows", [400, 5000])
def test_recall_within_and_across_shards(spark, shard_rows):
    vectors, labels = generate_test_vectors()
    df = create_df(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    result = find_near_duplicate_vectors(
        df, 0.93, shard_bytes=shard_rows * (32 * 16 + 256)
    )
    result = result.toArrow().sort_by("vec_id")
    n_expected, component_ids = brute_force_dedup(vectors, labels)
    n_actual = result["n_links"].to_numpy()
    assert (n_actual <= n_expected).all() and n_actual.sum() >= 0.99 * n_expected.sum()
    assert n_actual.sum() % 2 == 0
    assert (n_expected == 1).sum() > 300 and n_actual[n_expected == 1].mean() >= 0.98
    assert np.mean(result["component_id"].to_numpy() == component_ids) >= 0.99


def test_sample_results_match_brute_force(spark, sample_dir):
    table = read_table(spark, sample_dir, "embeddings").toArrow().sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    n_links, root_indices = brute_force_dedup(vectors, table["label"].to_numpy())
    ids = table["vec_id"].to_numpy()
    expected = zip(
        *[
            values.tolist()
            for values in (ids, n_links, ids[root_indices], ids == ids[root_indices])
        ]
    )
    assert_same_rows(queries.similar_embeddings(spark, sample_dir), expected)


def test_beam_width_calibration_restores_recall_on_sparse_graph():
    shard = embedding_dedup._normalize_vectors(
        np.random.default_rng(0).normal(size=(1500, 48))
    )
    pruned_layers = [
        np.where(np.arange(hnsw.DEGREE) < 3, x, -1)
        for x in hnsw.build_layers(shard.units)
    ]
    shard = shard._replace(layers=pruned_layers)

    def compute_recall(batches) -> float:
        return sum(len(query) for query, _ in batches) / len(shard.units)

    assert (
        len(pruned_layers) > 1
        and compute_recall(embedding_dedup._search(shard, shard, 0.93, 32)) < 0.7
    )
    beam_width = embedding_dedup._calibrate_beam_width(shard, shard, 0.93, 0.95)
    assert (
        compute_recall(embedding_dedup._search(shard, shard, 0.93, beam_width)) >= 0.9
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.00001], 0)]
    df = create_df(spark, vectors, EMBEDDINGS_SCHEMA)
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(find_near_duplicate_vectors(df, 0.6), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [(i, vector, 1, 0, i) for i, vector in enumerate(invalid_vectors * 2)]
    cases += [
        (20, [1.0, 1.0], None, 0, 20),
        (21, [1.0, 1.0], None, 0, 21),
        (None, [1.0, 1.0], 1, 0, None),
        (22, [1.0, 1.0], 2, 0, 22),
        (23, [1.0, 1.0, 0.0], 1, 0, 23),
        (24, [3e38, 3e38], 1, 3, -25),
        (-25, [1e-40, 1e-40], 1, 3, -25),
        *[(26, [1.0, 1.0], 1, 3, -25)] * 2,
        (27, [2.0], 1, 1, 27),
        (28, [5.0], 1, 1, 27),
        (29, [-5.0], 1, 0, 29),
    ]
    df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], EMBEDDINGS_SCHEMA)
    )
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, _, n_links, root in cases
    ]
    assert_same_rows(find_near_duplicate_vectors(df, 0.93), expected)
    assert find_near_duplicate_vectors(
        create_df(spark, [], EMBEDDINGS_SCHEMA), 0.93
    ).isEmpty()
