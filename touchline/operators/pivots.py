"""Pivot-based pruning of whole ranges of points before any pairwise comparison.

In high dimensions, the distance to a single pivot prunes little because nearly all points are about equidistant from it.
The difference of squared distances to two pivots is more selective: it gives a point's projection onto the line between
them, and two points are never closer than their projections. Each side is therefore clustered around its own pivots, and
each query cluster reads from each candidate cluster only the projection range within the radius of one of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

POINTS_PER_PIVOT = 128
PIVOT_ITERATIONS = 3
CHUNK_POINTS = 4096

# Queries are also clustered by radius. Otherwise one large radius would widen the ranges for its whole cluster.
RADIUS_WEIGHT = 2


def iter_radius_candidates(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield small groups of query indexes, each with a superset of the candidate indexes within any of their `radii`.

    The cost is that of comparing one in every `POINTS_PER_PIVOT` points with all points.
    """
    query_features = np.column_stack([queries, RADIUS_WEIGHT * radii])
    query_pivots, query_labels = fit_kmeans(
        query_features, -(-len(queries) // POINTS_PER_PIVOT), PIVOT_ITERATIONS
    )
    pivots, labels = fit_kmeans(
        candidates, -(-len(candidates) // POINTS_PER_PIVOT), PIVOT_ITERATIONS
    )
    own_pivot_dots = np.einsum("ij,ij->i", candidates, pivots[labels])
    for cluster_id, pivot in enumerate(query_pivots[:, :-1]):
        directions = pivot - pivots
        members = np.flatnonzero(query_labels == cluster_id)
        projections = candidates @ pivot - own_pivot_dots
        for rows in np.array_split(members, len(members) // (2 * POINTS_PER_PIVOT) + 1):
            lower_bounds = queries[rows] @ directions.T - np.outer(
                radii[rows], np.linalg.norm(directions, axis=1)
            )
            yield rows, np.flatnonzero(
                projections >= lower_bounds.min(axis=0, initial=np.inf)[labels] - 1e-12
            )


def fit_kmeans(
    points: np.ndarray, k: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to `k` centroids, initialised from evenly spaced rows, and return them with each point's cluster label."""
    centroids = points[
        np.linspace(0, len(points) - 1, min(k, len(points))).astype(np.int64)
    ]
    for _ in range(iterations):
        labels = find_nearest_centroids(centroids, points)
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = (np.add.reduceat(points[order], starts) / sizes[:, None]).astype(
            points.dtype
        )
    return centroids, find_nearest_centroids(centroids, points)


def find_nearest_centroids(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // CHUNK_POINTS + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )
