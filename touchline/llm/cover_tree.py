"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs within a given distance.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin et al.,
"Tree-independent dual-tree algorithms" (2013). The metric is Euclidean (chord) distance, sqrt(2 - 2 cos).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np

from touchline.llm.arrays import (
    offsets_of,
    run_start_mask,
    ranges,
    run_starts_and_lengths,
)
from touchline.llm.linking import TileComparison

# Margin added to the bounds, well above the rounding error of a distance. Pairs within this margin of the
# threshold are verified directly by cosine similarity.
TOLERANCE = 1e-6
# Nodes at or below this point count or radius are split directly into leaves.
TWIG_POINTS, TWIG_RADIUS = 8, 1e-4
ROWS_PER_BATCH = 256


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def link_similar_vectors(
    comparison: TileComparison, vectors: np.ndarray, threshold: float
) -> None:
    """Link the rows whose `vectors` have a cosine similarity of at least `threshold`."""
    left = CoverTree(vectors[comparison.left])
    right = left if comparison.is_single else CoverTree(vectors[comparison.right])
    left_weights = left.totals(comparison.weights[comparison.left])
    right_weights = right.totals(comparison.weights[comparison.right])
    left_links = np.zeros_like(left_weights)
    right_links = np.zeros_like(right_weights)
    for a, b in left.linked_nodes(right, threshold):
        np.add.at(left_links, a, right_weights[b])
        np.add.at(right_links, b, left_weights[a])
        comparison.connect(left.centres[a], right.centres[b] + comparison.right.start)

    # A self-join emits both directions of each pair plus self-matches, so count one side and subtract the latter.
    sides = [(left, left_links, 0), (right, right_links, comparison.right.start)]
    for tree, links, row_offset in sides[:1] if comparison.is_single else sides:
        nodes, points = tree.members(np.flatnonzero(links))
        np.add.at(comparison.links, row_offset + points, links[nodes])
        comparison.connect(row_offset + points, row_offset + tree.centres[nodes])
    if comparison.is_single:
        comparison.links -= comparison.weights


class CoverTree:
    """A cover tree over non-zero vectors, with the covering radius halving at each level.

    A node's children cover its points, are separated by more than their level's radius, and include its centre.
    Levels with no splits are skipped. Node ids start at 0 for the root; `radii` holds the
    distance from each centre to its farthest descendant point.
    """

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._squares = np.einsum("ij,ij->i", vectors, vectors)
        self.points = vectors / np.sqrt(self._squares)[:, None]
        self._order = np.arange(len(vectors))

        max_nodes = 2 * len(vectors)
        self.centres, self._starts, self.sizes = np.zeros((3, max_nodes), np.int64)
        self._first_child = np.arange(max_nodes)
        self._child_count = np.ones(max_nodes, np.int64)
        self.radii = np.zeros(max_nodes)
        self.sizes[0], self.radii[0] = (
            len(vectors),
            cosine_to_euclidean(self.points @ self.points[0]).max(),
        )
        self._nodes = 1
        queue = deque([0] if len(vectors) > 1 else [])
        while queue:
            queue.extend(self._split(queue.popleft()))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes, treating a leaf as its own child."""
        return ranges(self._first_child[nodes], self._child_count[nodes])

    def level(self, radius: float) -> np.ndarray:
        """Return the shallowest nodes whose points lie within `radius` of their centre, in depth-first order."""
        nodes = np.zeros(1, np.int64)
        while (
            should_expand := (self.radii[nodes] > radius) & (self.sizes[nodes] > 1)
        ).any():
            nodes = np.concatenate(
                [nodes[~should_expand], self.children(nodes[should_expand])]
            )
        return nodes[np.argsort(self._starts[nodes])]

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of node ids and point indices, with one entry per point in each node."""
        return (
            np.repeat(nodes, self.sizes[nodes]),
            self._order[ranges(self._starts[nodes], self.sizes[nodes])],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the points in each node."""
        prefix_sums = offsets_of(values[self._order])
        return prefix_sums[self._starts + self.sizes] - prefix_sums[self._starts]

    def linked_nodes(
        self, other: CoverTree, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield node pairs whose point pairs all meet `threshold`, covering each matching point pair exactly once.

        Node pairs entirely out of range are pruned, those entirely in range are emitted, and the rest are
        expanded. Siblings are compared together in a single matrix product.
        """
        max_dist = cosine_to_euclidean(threshold)
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            left, right = stack.pop()
            left = left[np.argsort(self.radii[left])]
            right_centres = other.points[other.centres[right]].T
            search_radii = other.radii[right] + max_dist + TOLERANCE
            for start in range(0, len(left), ROWS_PER_BATCH):
                rows = left[start : start + ROWS_PER_BATCH]
                cosines = self.points[self.centres[rows]] @ right_centres

                # Prefilter using the batch's largest radius, which needs only one pass over the matrix.
                candidates = np.flatnonzero(
                    cosines >= 1 - (self.radii[rows[-1]] + search_radii) ** 2 / 2
                )
                i, j = np.divmod(candidates, len(right))
                distances = cosine_to_euclidean(cosines.ravel()[candidates])
                may_link = distances <= self.radii[rows[i]] + search_radii[j]
                a = rows[i[may_link]]
                b = right[j[may_link]]
                distances = distances[may_link]
                is_linked = (
                    distances + self.radii[a] + other.radii[b] <= max_dist - TOLERANCE
                )
                is_leaf_pair = (self.sizes[a] == 1) & (other.sizes[b] == 1)
                borderline = np.flatnonzero(is_leaf_pair & ~is_linked)
                is_linked[borderline] = (
                    self._cosines(other, a[borderline], b[borderline]) >= threshold
                )
                yield a[is_linked], b[is_linked]
                should_expand = ~is_linked & ~is_leaf_pair
                stack += self._opened(other, a[should_expand], b[should_expand])

    def _opened(
        self, other: CoverTree, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand node pairs into child pairs, grouped into a small number of Cartesian products."""
        is_internal = self.sizes[a] > 1
        for node, candidates in _group_by_key(a[is_internal], b[is_internal]):
            yield self.children(node), other.children(candidates)
        for node, candidates in _group_by_key(b[~is_internal], a[~is_internal]):
            yield candidates, other.children(node)

    def _cosines(self, other: CoverTree, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = self.centres[a], other.centres[b]
        dot_products = np.einsum("ij,ij->i", self._vectors[x], other._vectors[y])
        return dot_products / np.sqrt(self._squares[x] * other._squares[y])

    def _split(self, node: int) -> np.ndarray:
        """Split a node and return its non-leaf children."""
        members = self._order[
            self._starts[node] : self._starts[node] + self.sizes[node]
        ]
        points = self.points[members]
        assignments = np.arange(len(members))
        if len(members) > TWIG_POINTS and self.radii[node] > TWIG_RADIUS:
            assignments = _greedy_cover(
                points, 2.0 ** (math.ceil(math.log2(self.radii[node] - TOLERANCE)) - 1)
            )
        order = np.argsort(assignments, kind="stable")
        starts, sizes = run_starts_and_lengths(run_start_mask(assignments[order]))
        distances = cosine_to_euclidean(
            np.einsum("ij,ij->i", points, points[assignments])
        )[order]
        members[:] = members[order]

        children = self._nodes + np.arange(len(starts))
        self._first_child[node], self._child_count[node] = self._nodes, len(starts)
        self._nodes += len(starts)
        self.centres[children], self.radii[children] = members[
            starts
        ], np.maximum.reduceat(distances, starts)
        self._starts[children], self.sizes[children] = (
            self._starts[node] + starts,
            sizes,
        )
        return children[sizes > 1]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to an earlier centre within `radius`, or to itself. Centres are more than `radius` apart."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = np.empty(0, np.int64)
    for start in range(0, len(points), ROWS_PER_BATCH):
        rows = np.arange(start, min(start + ROWS_PER_BATCH, len(points)))
        if start:
            cosines = points[rows] @ points[centres].T
            is_covered = cosines.max(axis=1) >= min_cosine
            assignments[rows[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
            rows = rows[~is_covered]
        covers = np.triu(points[rows] @ points[rows].T >= min_cosine, 1)
        for i in np.flatnonzero(covers.any(axis=1)):
            if assignments[rows[i]] == rows[i]:
                assignments[rows[covers[i] & (assignments[rows] == rows)]] = rows[i]
        centres = np.concatenate([centres, rows[assignments[rows] == rows]])
    return assignments


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each distinct key, as a single-element array, with its values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    for start, size in zip(*run_starts_and_lengths(run_start_mask(keys))):
        yield keys[start : start + 1], values[start : start + size]
