"""Set similarity join between two tiles, using R-trees over count vectors.

Based on Zhang et al., "A transformation-based framework for KNN set similarity search" (2020). Tokens are hashed
into groups, and each set is mapped to a vector of token counts per group. The overlap of two sets is at most the sum
of their element-wise minima, and the same sum over the upper corners of two boxes bounds every pair inside them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import batch_by_size, segment_ids
from touchline.llm.linking import TileComparison

FANOUT = 8
# Sentinel label for a box whose rows are not known to share a connected component.
MIXED = -1
MIN_GROUPS, MAX_GROUPS = 16, 256
# Approximate per-batch limits on intermediate array elements and bitset tokens.
CELLS_PER_BATCH = 1 << 19
TOKENS_PER_BATCH = 1 << 15


def link_similar_sets(
    meeting: TileComparison, percent: int, count_links: bool = True
) -> None:
    """Link the rows whose `shingles` have a Jaccard similarity of at least `percent`.

    If `count_links` is false, pairs are verified incrementally and boxes already in the same component are skipped.
    """
    sets = meeting.rows["shingles"].chunk(0)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    tokens = sets.flatten().to_numpy()

    # Tokens that occur in only one set cannot contribute to an overlap. Dropping them tightens every bound.
    _, token_ids, doc_freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[token_ids] > 1
    set_ids = segment_ids(sizes)[is_shared]
    token_ids = (np.cumsum(doc_freqs > 1) - 1)[token_ids[is_shared]]
    num_groups = min(max(int(sizes.mean()) // 2, MIN_GROUPS), MAX_GROUPS)
    points = np.bincount(
        set_ids * num_groups + tokens[is_shared] % num_groups,
        minlength=len(sizes) * num_groups,
    )
    points = points.astype(np.min_scalar_type(points.max())).reshape(
        len(sizes), num_groups
    )

    height = next(height for height in range(1, 64) if FANOUT**height >= len(sizes))
    left = CountTree(points[meeting.left], sizes[meeting.left], height)
    right = (
        left
        if meeting.is_single
        else CountTree(points[meeting.right], sizes[meeting.right], height)
    )
    candidates = left.join(right, percent)
    min_pairs = math.inf if count_links else 4 * len(sizes)
    while (pairs := _take_pairs(candidates, min_pairs)).size:
        a, b = pairs[0], pairs[1] + meeting.right.start
        is_link = meets_jaccard_threshold(
            percent,
            _count_overlaps(set_ids, token_ids, len(sizes), a, b),
            sizes[a] + sizes[b],
        )
        a = a[is_link]
        b = b[is_link]
        min_pairs = 2 * min_pairs
        np.add.at(meeting.links, a, meeting.weights[b])
        np.add.at(meeting.links, b, meeting.weights[a])
        meeting.connect(a, b)
        left.label(meeting.roots[meeting.left])
        right.label(meeting.roots[meeting.right])


def _take_pairs(batches: Iterator[np.ndarray], min_pairs: float) -> np.ndarray:
    """Consume and concatenate batches until `min_pairs` is reached or the iterator is exhausted."""
    buffered = next(batch_by_size(batches, lambda pairs: pairs.shape[1], min_pairs), [])
    return np.hstack([np.empty((2, 0), np.int32), *buffered])


def meets_jaccard_threshold(
    percent: int, overlap: np.ndarray, size_sum: np.ndarray
) -> np.ndarray:
    """Return whether two sets with this overlap and combined size have a Jaccard similarity of at least `percent`."""
    return 100 * overlap >= percent * (size_sum - overlap)


class _BoundingBoxes(NamedTuple):
    """One tree level: each bounding box's upper corner and its minimum and maximum set size."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """An R-tree bulk-loaded with Sort-Tile-Recursive: first by set size, then by the axes with the widest range.

    The children of box `n` start at index `FANOUT * n` in the level below; level 0 holds the points.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, height: int):
        self._rows = np.argsort(sizes, kind="stable").astype(np.int32)
        for level, axis in zip(
            range(height - 1, 1, -1), np.argsort(np.ptp(points, axis=0))[::-1]
        ):
            slab = np.arange(len(sizes)) // FANOUT**level
            self._rows = self._rows[np.lexsort([points[self._rows, axis], slab])]
        self._levels = [
            _BoundingBoxes(points[self._rows], sizes[self._rows], sizes[self._rows])
        ]
        for _ in range(height - 1):
            children = self._levels[-1]
            starts = np.arange(0, len(children.corners), FANOUT)
            ufuncs = np.maximum, np.minimum, np.maximum
            self._levels.append(
                _BoundingBoxes(
                    *(
                        op.reduceat(values, starts)
                        for op, values in zip(ufuncs, children)
                    )
                )
            )
        self._components = [
            np.full(len(boxes.corners), MIXED) for boxes in self._levels
        ]

    def label(self, components: np.ndarray) -> None:
        """Record each row's component so that joins, even those in progress, skip box pairs in the same component."""
        min_labels = max_labels = components[self._rows]
        for labels in self._components:
            labels[:] = np.where(min_labels == max_labels, min_labels, MIXED)
            starts = np.arange(0, len(labels), FANOUT)
            min_labels = np.minimum.reduceat(min_labels, starts)
            max_labels = np.maximum.reduceat(max_labels, starts)

    def join(self, other: CountTree, percent: int) -> Iterator[np.ndarray]:
        """Yield batches of candidate row pairs left after pruning. A self-join emits each pair of distinct rows once."""
        root = np.zeros(1, np.int64)
        return self._descend(other, percent, len(self._levels) - 1, root, root)

    def _descend(
        self, other: CountTree, percent: int, level: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compare the children at `level` of each box pair, recursing into pairs that cannot be pruned."""
        left = self._levels[level]
        right = other._levels[level]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        step = max(1, CELLS_PER_BATCH // (FANOUT**2 * left.corners.shape[1]))
        for start in range(0, len(a), step):
            x = (FANOUT * a[start : start + step, None] + left_offsets).ravel()
            y = (FANOUT * b[start : start + step, None] + right_offsets).ravel()
            is_valid = (x < len(left.corners)) & (y < len(right.corners))
            if other is self:
                is_valid &= x <= y if level else x < y
            x, y = x[is_valid], y[is_valid]
            component = self._components[level][x]
            needs_check = (component == MIXED) | (
                component != other._components[level][y]
            )
            x, y = x[needs_check], y[needs_check]
            minima = np.minimum(
                left.corners.take(x, axis=0), right.corners.take(y, axis=0)
            )
            bound = np.minimum(
                minima.sum(axis=1, dtype=np.uint32),
                np.minimum(left.largest[x], right.largest[y]),
            )
            is_candidate = meets_jaccard_threshold(
                percent, bound, left.smallest[x] + right.smallest[y]
            )
            if level:
                yield from self._descend(
                    other, percent, level - 1, x[is_candidate], y[is_candidate]
                )
            else:
                yield np.stack(
                    [self._rows[x[is_candidate]], other._rows[y[is_candidate]]]
                )


def _count_overlaps(
    set_ids: np.ndarray,
    token_ids: np.ndarray,
    num_sets: int,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Compute the exact intersection size of each pair using bitsets."""
    overlaps = np.zeros(len(a), np.int64)
    for first_id in range(0, token_ids.max() + 1 if len(a) else 0, TOKENS_PER_BATCH):
        in_batch = (token_ids >= first_id) & (token_ids < first_id + TOKENS_PER_BATCH)
        ids = token_ids[in_batch] - first_id
        width = ids.max() // 64 + 1
        bitsets = np.zeros(num_sets * width, np.uint64)
        np.add.at(
            bitsets,
            set_ids[in_batch] * width + (ids >> 6),
            np.uint64(1) << (ids & 63).view(np.uint64),
        )
        bitsets = bitsets.reshape(num_sets, width)
        step = CELLS_PER_BATCH // 8 // width
        for start in range(0, len(a), step):
            chunk = slice(start, start + step)
            intersection = bitsets.take(a[chunk], axis=0) & bitsets.take(
                b[chunk], axis=0
            )
            overlaps[chunk] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.uint32
            )
    return overlaps
