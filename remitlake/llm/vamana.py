"""Flat proximity graph index over one shard of unit vectors (Vamana; Subramanya et al., 2019).

A graph is an adjacency array with one row of neighbor indices per vector, padded with -1. All steps are
vectorized over batches of vectors. Distances are squared Euclidean, which equals 2 - 2 * cosine.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_SIZE = 256
_NUM_MEDOIDS = 8
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class VamanaConfig:
    """Build parameters: maximum out-`degree`, search `beam` width, and `alpha` (above 1 keeps longer edges)."""

    degree: int = 16
    beam: int = 24
    alpha: float = 1.2


def fit_centroids(
    vectors: np.ndarray, max_centroids: int, max_similarity: float
) -> np.ndarray:
    """Fit up to `max_centroids` spherical k-means centroids with pairwise cosine below `max_similarity`.

    A dense group of near-duplicates therefore gets a single centroid, regardless of its size.
    """
    centroids = vectors[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= max_similarity, -1).any(axis=1)
        ]
    return centroids


def find_medoids(vectors: np.ndarray, max_similarity: float) -> np.ndarray:
    """Return the search entry points: the index of the vector nearest to each of a few centroids."""
    return np.unique(
        (fit_centroids(vectors, _NUM_MEDOIDS, max_similarity) @ vectors.T).argmax(
            axis=1
        )
    )


def build(
    vectors: np.ndarray, entry_points: np.ndarray, config: VamanaConfig
) -> np.ndarray:
    """Build the graph in batches of doubling size: search for candidates, prune them, and add reverse edges."""
    graph = np.full((len(vectors), config.degree), -1)
    num_inserted = 0
    while num_inserted < len(vectors):
        batch = np.arange(
            num_inserted,
            min(
                len(vectors),
                num_inserted + min(_BLOCK_SIZE, max(_NUM_MEDOIDS, num_inserted)),
            ),
        )
        candidates, _ = greedy_search(
            vectors, graph, entry_points, vectors[batch], config.beam
        )
        graph[batch] = robust_prune(
            vectors, batch, np.hstack([candidates, graph[batch]]), config
        )
        _add_reverse_edges(vectors, graph, batch, config)
        num_inserted += len(batch)
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded vector until its `beam_width` nearest have all been expanded.

    Returns the indices of those vectors and the query-to-vector distance matrix, with infinity for unvisited vectors.
    """
    distance_matrix = _init_distance_matrix(len(queries), len(vectors))
    beam_nodes = np.full((len(queries), beam_width), -1)
    beam_distances = np.full(beam_nodes.shape, np.inf, np.float32)
    unexpanded = np.zeros(beam_nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = _deduplicate_neighbors(
        np.broadcast_to(entry_points, (len(queries), entry_points.shape[-1]))
    )
    while len(active):
        row, column = np.nonzero(distance_matrix[active[:, None], candidates] == np.inf)
        query_idx = active[row]
        vector_idx = candidates[row, column]
        distances = np.full(candidates.shape, np.inf, np.float32)
        distances[row, column] = distance_matrix[query_idx, vector_idx] = (
            _paired_distances(queries, query_idx, vectors, vector_idx)
        )

        merged_distances = np.hstack([beam_distances[active], distances])
        nearest = (
            np.arange(len(active))[:, None],
            np.argsort(merged_distances, axis=1)[:, :beam_width],
        )
        beam_distances[active] = merged_distances[nearest]
        beam_nodes[active] = np.hstack([beam_nodes[active], candidates])[nearest]
        unexpanded[active] = np.hstack([unexpanded[active], distances < np.inf])[
            nearest
        ]

        active = active[unexpanded[active].any(axis=1)]
        next_slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_slot] = False
        candidates = graph[beam_nodes[active, next_slot]]
    return np.where(beam_distances < np.inf, beam_nodes, -1), distance_matrix


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, vector) index pairs within `radius`. `entry_points` has one row per query.

    A greedy search finds the query's neighborhood. A breadth-first search then expands every vector inside
    the radius, so the beam width does not limit the number of results. It traverses edges in both directions,
    because near-duplicates all link to their original, whose degree limit prevents it from linking back.
    """
    tails, slots = np.nonzero(graph >= 0)
    heads = graph[tails, slots]
    # An edge longer than the diameter cannot connect two results.
    is_short = _paired_distances(vectors, tails, vectors, heads) <= 4 * radius
    tails, heads = np.concatenate([tails[is_short], heads[is_short]]), np.concatenate(
        [heads[is_short], tails[is_short]]
    )
    tails = tails[np.argsort(heads)]
    targets, edge_offsets = np.unique(np.sort(heads), return_index=True)
    for offset in range(0, len(queries), _BLOCK_SIZE):
        block = queries[offset : offset + _BLOCK_SIZE]
        _, distance_matrix = greedy_search(
            vectors,
            graph,
            entry_points[offset : offset + _BLOCK_SIZE],
            block,
            beam_width,
        )
        frontier = distance_matrix <= radius
        while len(tails) and frontier.any():
            reached = np.logical_or.reduceat(
                frontier.take(tails, axis=1), edge_offsets, axis=1
            )
            query_idx, target_idx = np.nonzero(
                reached & (distance_matrix[:, targets] == np.inf)
            )
            distance_matrix[query_idx, targets[target_idx]] = distances = (
                _paired_distances(block, query_idx, vectors, targets[target_idx])
            )
            frontier[:] = False
            frontier[query_idx, targets[target_idx]] = distances <= radius
        query_idx, vector_idx = np.nonzero(distance_matrix <= radius)
        yield offset + query_idx, vector_idx


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: VamanaConfig
) -> np.ndarray:
    """Select each node's out-edges, nearest first, skipping candidates that are closer to a selected neighbor.

    Remaining slots are filled with skipped candidates, unless a selected neighbor is `alpha` times closer to them.
    """
    candidates = _deduplicate_neighbors(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    candidate_vectors = vectors[candidates]
    distances = np.maximum(
        2 - 2 * (candidate_vectors @ vectors[nodes, :, None])[..., 0], 1e-9
    )
    occlusion = np.where(candidates < 0, np.inf, 0)
    edges = np.full((len(nodes), config.degree), -1)
    rows = np.arange(len(nodes))
    for slot in range(config.degree):
        # Distances never exceed 4, so adding 5 ranks occluded candidates last.
        sort_key = np.where(
            occlusion < config.alpha**2, distances + 5 * (occlusion >= 1), np.inf
        )
        selected = sort_key.argmin(axis=1)
        edges[:, slot] = np.where(
            sort_key[rows, selected] < np.inf, candidates[rows, selected], -1
        )
        distances_to_selected = np.maximum(
            2
            - 2
            * (candidate_vectors @ candidate_vectors[rows, selected, :, None])[..., 0],
            1e-9,
        )
        occlusion = np.maximum(occlusion, distances / distances_to_selected)
        occlusion[rows, selected] = np.inf
    return edges


def build_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list to an adjacency array with `num_nodes` rows, padded with -1."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((num_nodes, slots.max(initial=0) + 1), -1)
    graph[sources, slots] = targets
    return graph


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray, config: VamanaConfig
) -> None:
    row, slot = np.nonzero(graph[batch] >= 0)
    targets, target_idx = np.unique(graph[batch[row], slot], return_inverse=True)
    in_neighbors = build_padded_adjacency(target_idx, batch[row], len(targets))
    # Prune the few high in-degree hubs over several passes, so they do not widen every node's candidate row.
    for offset in range(0, in_neighbors.shape[1], config.degree):
        pending = in_neighbors[:, offset] >= 0
        candidates = np.hstack(
            [
                graph[targets[pending]],
                in_neighbors[pending, offset : offset + config.degree],
            ]
        )
        graph[targets[pending]] = robust_prune(
            vectors, targets[pending], candidates, config
        )


def _init_distance_matrix(num_queries: int, num_vectors: int) -> np.ndarray:
    """Initialize distances to infinity. An extra NaN column makes -1 padding neither unvisited nor within any radius."""
    distance_matrix = np.full((num_queries, num_vectors + 1), np.inf, np.float32)
    distance_matrix[:, -1] = np.nan
    return distance_matrix


def _paired_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    return 2 - 2 * paired_cosines(queries, query_idx, vectors, vector_idx)


def paired_cosines(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of each (query, vector) index pair, in the dtype of `vectors`."""
    result = np.empty(len(query_idx), vectors.dtype)
    chunk_size = 16 * _BLOCK_SIZE
    for offset in range(0, len(query_idx), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        result[chunk] = np.einsum(
            "ij,ij->i",
            queries.take(query_idx[chunk], axis=0),
            vectors.take(vector_idx[chunk], axis=0),
        )
    return result


def _deduplicate_neighbors(neighbors: np.ndarray) -> np.ndarray:
    neighbors = np.sort(neighbors, axis=1)
    neighbors[:, 1:][neighbors[:, 1:] == neighbors[:, :-1]] = -1
    return neighbors
