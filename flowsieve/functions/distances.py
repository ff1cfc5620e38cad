"""Pairwise Euclidean distances between two sets of vectors, computed in batches to bound memory."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Tolerance for rounding error in distances computed by matrix multiplication, relative to the squared norms.
DISTANCE_TOLERANCE = 1e-10

_DISTANCES_PER_BATCH = 1 << 19
_STRIPES_PER_NEIGHBOR = 48


def squared_distances(
    vectors: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive slices of ``vectors``, each with its squared distances to all ``points``."""
    left = np.column_stack(
        [vectors, np.square(vectors).sum(axis=1), np.ones(len(vectors))]
    )
    right = np.column_stack(
        [-2 * points, np.ones(len(points)), np.square(points).sum(axis=1)]
    )
    batch_size = max(64, _DISTANCES_PER_BATCH // len(points))
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, left[batch] @ right.T


class Neighbors(NamedTuple):
    """Pairs of query index (``seeker``) and point index, with their distance and 0-based rank per query."""

    seeker: np.ndarray
    point: np.ndarray
    distance: np.ndarray
    rank: np.ndarray


def find_nearest_neighbors(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
    radius: np.ndarray,
) -> Neighbors:
    """Find each query's ``k`` nearest points within its ``radius``, excluding its own id. Ties go to the lower id.

    A matrix product selects a superset of the neighbors; exact distances are computed only for those candidates.
    """
    results = []
    for batch, sq_dists in squared_distances(queries, points):
        sq_norms = np.square(queries[batch]).sum(axis=1)
        threshold = radius[batch] ** 2
        is_candidate = (
            sq_dists
            <= (threshold + DISTANCE_TOLERANCE * (threshold + sq_norms))[:, None]
        )
        if np.count_nonzero(is_candidate) > 4 * k * len(sq_dists):
            threshold = np.fmin(threshold, _kth_distance_upper_bound(sq_dists, k))
            is_candidate = (
                sq_dists
                <= (threshold + DISTANCE_TOLERANCE * (threshold + sq_norms))[:, None]
            )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(is_candidate) + batch.start * len(points), len(points)
        )
        not_self = query_ids[query_idx] != point_ids[point_idx]
        query_idx = query_idx[not_self]
        point_idx = point_idx[not_self]
        distance = np.linalg.norm(queries[query_idx] - points[point_idx], axis=1)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((point_ids[point_idx], distance, query_idx))[rank < k]
        results.append(
            (query_idx[top_k], point_idx[top_k], distance[top_k], rank[rank < k])
        )
    return Neighbors(*map(np.concatenate, zip(*results, strict=True)))


def _kth_distance_upper_bound(sq_dists: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the ``k + 1`` smallest entries of each row.

    Only the minima of a row's interleaved stripes are ranked, which is nearly as tight as ranking the full row.
    """
    num_rows, num_points = sq_dists.shape
    stripes = min(num_points, _STRIPES_PER_NEIGHBOR * (k + 1))
    minima = np.fmin.reduce(
        sq_dists[:, : num_points - num_points % stripes].reshape(num_rows, -1, stripes),
        axis=1,
    )
    return np.partition(minima, k, axis=1)[:, k]
