"""Hierarchical navigable small world (HNSW) index for one shard, built and searched within a task.

Based on Malkov and Yashunin (2016). Queries traverse the graph in batches, so each step is a single
vectorized NumPy operation. Vectors must have unit norm and be in random order, because the first
ones form the upper layers. Each layer is an adjacency table with one row per node, padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wordloom.llm.buffers import lengths_to_row_indices, concat_ranges

DEGREE = 32
_LAYER_RATIO = 16
_BUILD_BEAM_WIDTH = 40
_DESCENT_BEAM_WIDTH = 4
_INSERT_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# Maximum number of vector components gathered per step, which bounds task memory.
_MAX_CELLS_PER_STEP = 1 << 21

Layers = list[np.ndarray]


def build_layers(vectors: np.ndarray) -> Layers:
    """Build the layers, ordered from the smallest (top) to the base layer of all ``vectors``.

    Nodes are inserted from the highest level down, so each layer starts as a copy of the one above.
    """
    sizes = [len(vectors)]
    while sizes[0] > DEGREE:
        sizes.insert(0, sizes[0] // _LAYER_RATIO)
    layers = []
    links = np.full((len(vectors), DEGREE), -1, np.int32)
    n_inserted = 0
    for size in sizes:
        while n_inserted < size:
            batch_size = min(
                max(n_inserted, DEGREE), _INSERT_BATCH_SIZE, size - n_inserted
            )
            _insert(
                [*layers, links],
                vectors,
                np.arange(n_inserted, n_inserted + batch_size),
            )
            n_inserted += batch_size
        layers.append(links[:size].copy())
    return layers


def range_search(
    layers: Layers,
    vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(query, node)`` pairs with a cosine similarity of at least ``min_cosine``.

    If a query's entire beam is in range, the search continues through all in-range neighbors, so
    ``beam_width`` does not limit the number of matches.
    """
    batch_size = max(
        1,
        _MAX_CELLS_PER_STEP
        // (max(beam_width, _EXPANSIONS_PER_STEP * DEGREE) * vectors.shape[1]),
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        nodes, scores = _search_nearest(layers, vectors, batch, beam_width)
        is_hit = scores >= min_cosine
        is_saturated = is_hit.all(axis=1)
        query_idx, beam_idx = np.nonzero(is_hit & ~is_saturated[:, None])
        yield query_idx + start, nodes[query_idx, beam_idx]
        for query_idx in np.flatnonzero(is_saturated):
            matches = _expand_in_range(
                layers[-1], vectors, batch[query_idx], nodes[query_idx], min_cosine
            )
            yield np.full(len(matches), query_idx + start), matches


def _search_nearest(
    layers: Layers, vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest nodes and their cosine similarities.

    Falls back to brute force when the beam is at least as wide as the graph.
    """
    if beam_width >= len(vectors):
        return np.tile(np.arange(len(vectors)), (len(queries), 1)), queries @ vectors.T
    entry_points = np.zeros((len(queries), 1), np.int32)
    for links in layers[:-1]:
        entry_points, _ = _search_layer(
            links, vectors, queries, entry_points, _DESCENT_BEAM_WIDTH
        )
    return _search_layer(
        layers[-1], vectors, queries, entry_points, max(beam_width, _DESCENT_BEAM_WIDTH)
    )


def _search_layer(
    links: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search in one layer, expanding the best open nodes until none remain."""
    nodes = np.pad(
        entry_points,
        ((0, 0), (0, beam_width - entry_points.shape[1])),
        constant_values=-1,
    )
    scores = _compute_cosines(vectors, queries, nodes)
    is_open = nodes >= 0
    visited = np.zeros((len(queries), len(links) + 1), bool)
    np.put_along_axis(visited, nodes, True, axis=1)
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        row = active[:, None]
        to_expand = _top_k_indices(
            np.where(is_open[active], scores[active], -np.inf), _EXPANSIONS_PER_STEP
        )
        is_open[row, to_expand] = False
        discovered = []
        for node in nodes[row, to_expand].T:
            neighbors = links[node.clip(min=0)]
            discovered.append(np.where(visited[row, neighbors], -1, neighbors))
            visited[row, neighbors] = True
        new_nodes = np.hstack(discovered)
        all_scores = np.hstack(
            [scores[active], _compute_cosines(vectors, queries[active], new_nodes)]
        )
        top_idx = _top_k_indices(all_scores, beam_width)
        scores[active] = np.take_along_axis(all_scores, top_idx, axis=1)
        nodes[active] = np.take_along_axis(
            np.hstack([nodes[active], new_nodes]), top_idx, axis=1
        )
        is_open[active] = np.take_along_axis(
            np.hstack([is_open[active], new_nodes >= 0]), top_idx, axis=1
        )
    return nodes, scores


def _expand_in_range(
    links: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    hits: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return ``hits`` plus all nodes reached by breadth-first search within range of ``query``."""
    frontiers = [hits]
    visited = np.zeros(len(links) + 1, bool)
    visited[hits] = visited[-1] = True
    while len(frontiers[-1]):
        previously_visited = visited.copy()
        visited[links[frontiers[-1]]] = True
        new_nodes = np.flatnonzero(visited & ~previously_visited)
        frontiers.append(new_nodes[vectors[new_nodes] @ query >= min_cosine])
    return np.concatenate(frontiers)


def _insert(layers: Layers, vectors: np.ndarray, new_nodes: np.ndarray) -> None:
    """Link ``new_nodes`` bidirectionally to nearby nodes in the last layer and to each other."""
    links = layers[-1]
    pairwise_cosines = vectors[new_nodes] @ vectors[new_nodes].T
    candidates = new_nodes[
        _top_k_indices(pairwise_cosines, min(DEGREE // 2 + 1, len(new_nodes)))
    ]
    candidates[candidates == new_nodes[:, None]] = -1
    if new_nodes[0]:
        nearest, _ = _search_nearest(
            layers, vectors[: new_nodes[0]], vectors[new_nodes], _BUILD_BEAM_WIDTH
        )
        candidates = np.hstack([nearest, candidates])
    neighbors = _select_diverse_neighbors(vectors, new_nodes, candidates, DEGREE // 2)
    links[new_nodes, : neighbors.shape[1]] = neighbors

    source = np.repeat(new_nodes, neighbors.shape[1])
    target = neighbors.ravel()
    needs_backlink = (target >= 0) & ~(links[target] == source[:, None]).any(axis=1)
    source = source[needs_backlink]
    target = target[needs_backlink]
    targets, n_backlinks = np.unique(target, return_counts=True)
    backlinks = np.full((len(targets), n_backlinks.max(initial=0)), -1)
    backlinks[lengths_to_row_indices(n_backlinks), concat_ranges(0, n_backlinks)] = (
        source[np.argsort(target, kind="stable")]
    )
    merged = np.sort(np.hstack([links[targets], backlinks[:, :DEGREE]]))[:, ::-1]
    links[targets] = merged[:, :DEGREE]
    n_links = (merged >= 0).sum(axis=1)
    to_prune = np.flatnonzero(n_links > DEGREE)
    to_prune = to_prune[np.argsort(n_links[to_prune])]
    for start in range(0, len(to_prune), _INSERT_BATCH_SIZE):
        batch = to_prune[start : start + _INSERT_BATCH_SIZE]
        candidates = merged[batch, : n_links[batch[-1]]]
        links[targets[batch]] = _select_diverse_neighbors(
            vectors, targets[batch], candidates, DEGREE
        )


def _select_diverse_neighbors(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select ``k`` candidates per node using the HNSW neighbor selection heuristic.

    Candidates closer to the node than to any nearer, already selected candidate are preferred.
    """
    scores = _compute_cosines(vectors, vectors[nodes], candidates)
    order = np.argsort(-scores, axis=1)
    candidates, scores = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, scores)
    )
    candidate_vectors = vectors[candidates]
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_selected = ~is_pruned[:, rank, None]
        is_pruned[:, rank + 1 :] |= occludes[:, rank, rank + 1 :] & is_selected
    preferred = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(candidates, preferred, axis=1)


def _compute_cosines(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0, (vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]
