"""IVF-style index that partitions large groups of unit vectors into cells and routes queries to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_matrix,
    to_values,
    to_binary_array,
    normalise_rows,
)
from touchline.operators.joins import lookup_join
from touchline.operators.pivots import iter_radius_candidates
from touchline.operators.sampling import sample_groups
from touchline.operators.summaries import GroupSummaries, summarise_groups
from touchline.operators.tiles import Kernel
from touchline.session import materialise

MAX_CELLS = 1024
TRAINING_ROWS_PER_CELL = 64
MAX_TRAINING_ROWS = 24 * MAX_CELLS
TRAINING_ITERATIONS = 10
CHUNK_ROWS = 1024
PREFILTER_MIN_MEMBERS = 8192
SKETCH_COMPONENTS = 32
SKETCH_TRAINING_ROWS = 512

# Each cell summary holds three vectors, so this many cells take tens of megabytes.
MAX_BROADCAST_CELLS = 16_384

# Similarities this close to a threshold may tie with it once they are rounded for ranking.
THRESHOLD_MARGIN = 1e-7
TIE_MARGIN = 1e-14
# This margin also covers the rounding error from multiplying sketches in single precision.
SKETCH_MARGIN = 5e-5


class CellIndex:
    """Index that assigns each group's vectors (`id`, `vector`) to the cell with the nearest centroid.

    `members` holds the vectors with their cell, and `outlines` holds each cell's `centre` and bounding box. `on` is
    the cell key: the group key plus a cell column. When cells are stored separately, `members_of` loads only the
    cells referenced by the given routed queries.
    """

    def __init__(
        self,
        members: DataFrame,
        outlines: DataFrame,
        on: Sequence[str],
        members_of: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.members = members
        self.on = list(on)
        self.members_of = members_of
        self._cell = on[-1]
        self._outlines = GroupSummaries(outlines, on[:-1], MAX_BROADCAST_CELLS)
        self.outlines = self._outlines.frame

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        on: Sequence[str],
        cell_rows: int,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> CellIndex:
        """Partition each group into cells of about `cell_rows` rows. `prune` may drop vectors that no search needs.

        Cells are deterministic because their centroids are trained on a sample selected by id.
        """
        cell_key = [*on, f"_cell_{len(on)}"]
        centroids = train_centroids(vectors, on, cell_key[-1], cell_rows)
        members = materialise(
            assign_nearest_cell(
                centroids, prune(vectors) if prune else vectors, cell_key[-1]
            )
        )

        def compute_bounding_box(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            points = to_matrix(batch["vector"])
            return {"lowest": points.min(axis=0), "highest": points.max(axis=0)}

        cell_vectors = members.select(*cell_key, "vector")
        boxes = summarise_groups(
            cell_vectors,
            cell_key,
            {"lowest": np.minimum, "highest": np.maximum},
            compute_bounding_box,
        )
        return cls(
            members,
            lookup_join(boxes, centroids.frame, cell_key, nulls_match=True),
            cell_key,
        )

    def home(self, queries: DataFrame) -> DataFrame:
        """Assign each query to its nearest non-empty cell."""
        return assign_nearest_cell(self._outlines, queries, self._cell)

    def within_reach(self, queries: DataFrame, skip_home: bool = False) -> DataFrame:
        """Return one row per query and cell that may hold a vector meeting the query's similarity threshold (`floor`).

        With `skip_home`, exclude the query's nearest cell, as assigned by `home`.
        """
        cell_col, query_cols = self._cell, queries.columns

        def route_queries(
            batch: pa.RecordBatch, summaries: pa.RecordBatch
        ) -> Iterator[Columns]:
            summaries = summaries.sort_by(cell_col)
            vectors = to_matrix(batch["vector"])
            centroids = to_matrix(summaries["centre"])
            lower_bounds = to_matrix(summaries["lowest"])
            upper_bounds = to_matrix(summaries["highest"])
            squared_radii = 2 - 2 * (to_values(batch["floor"]) - THRESHOLD_MARGIN)
            similarities = vectors @ centroids.T
            is_candidate = (
                _boundary_distances(similarities, centroids) ** 2
                <= squared_radii[:, None]
            )
            if skip_home:
                is_candidate[
                    np.arange(len(is_candidate)), _stable_argmax(similarities)
                ] = False
            for cell_idx in range(len(centroids)):
                query_idx = np.flatnonzero(is_candidate[:, cell_idx])
                gaps = vectors[query_idx] - np.clip(
                    vectors[query_idx], lower_bounds[cell_idx], upper_bounds[cell_idx]
                )
                is_candidate[query_idx, cell_idx] = (
                    np.einsum("ij,ij->i", gaps, gaps) <= squared_radii[query_idx]
                )
            offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1)))
            cells = pa.ListArray.from_arrays(
                offsets, summaries[cell_col].take(np.nonzero(is_candidate)[1])
            )
            yield select_columns(batch, query_cols) | {cell_col: cells}

        routes = materialise(
            self._outlines.apply(
                queries,
                route_queries,
                build_output_schema(queries, query_cols, f"{cell_col} array<int>"),
            )
        )
        return routes.withColumn(cell_col, F.explode(cell_col))


def assign_nearest_cell(
    centres: GroupSummaries, vectors: DataFrame, cell_col: str
) -> DataFrame:
    """Add `cell_col`, the cell of the nearest centroid in each row's group."""
    input_cols = vectors.columns

    def assign_batch(batch: pa.RecordBatch, cells: pa.RecordBatch) -> Iterator[Columns]:
        cells = cells.sort_by(cell_col)
        nearest = _find_nearest_centroids(
            to_matrix(batch["vector"]), to_matrix(cells["centre"])
        )
        yield select_columns(batch, input_cols) | select_columns(
            cells, [cell_col], nearest
        )

    return centres.apply(
        vectors,
        assign_batch,
        build_output_schema(vectors, input_cols, f"{cell_col} int"),
    )


def with_prefilter(kernel: Kernel) -> Kernel:
    """Wrap `kernel` so it only receives queries and cell members that may meet a query's threshold (`floor`)."""

    def prefiltered_kernel(
        queries: pa.RecordBatch, members: pa.RecordBatch
    ) -> Iterator[Columns]:
        query_vectors = to_matrix(queries["vector"])
        member_vectors = to_matrix(members["vector"])
        for query_idx, member_idx in iter_candidate_blocks(
            query_vectors, to_values(queries["floor"]), member_vectors
        ):
            yield from kernel(queries.take(query_idx), members.take(member_idx))

    return prefiltered_kernel


def iter_candidate_blocks(
    queries: np.ndarray, thresholds: np.ndarray, members: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield small blocks of query and member indices, covering each pair that meets its threshold exactly once.

    A vector's sketch is its leading principal components plus the norm of the residual. The distance between two
    sketches is a lower bound on the true distance, so there are no false negatives. Pivot-based range pruning skips
    most members, and only the remaining sketches are compared pairwise.
    """
    query_sketches, member_sketches = _compute_sketches(queries, members)
    squared_radii = np.clip(2 - 2 * (thresholds - SKETCH_MARGIN), 0, 16)

    # Augment the sketches so that a non-negative dot product means the pair is within the search radius.
    slack = squared_radii - (query_sketches**2).sum(axis=1)
    left = np.column_stack(
        [2 * query_sketches, slack, np.ones(len(query_sketches))]
    ).astype(np.float32)
    right = np.column_stack(
        [
            member_sketches,
            np.ones(len(member_sketches)),
            -(member_sketches**2).sum(axis=1),
        ]
    ).astype(np.float32)
    for query_idx, candidate_idx in iter_radius_candidates(
        query_sketches, np.sqrt(squared_radii), member_sketches
    ):
        for member_idx in np.array_split(
            candidate_idx, len(candidate_idx) // PREFILTER_MIN_MEMBERS + 1
        ):
            within_radius = left[query_idx] @ right[member_idx].T >= 0
            if (is_candidate := within_radius.any(axis=0)).any():
                yield query_idx[within_radius.any(axis=1)], member_idx[is_candidate]


def _compute_sketches(*matrices: np.ndarray) -> list[np.ndarray]:
    sample = np.vstack(
        [matrix[:: 1 + len(matrix) // SKETCH_TRAINING_ROWS] for matrix in matrices]
    )
    principal_axes = np.linalg.eigh(sample.T @ sample).eigenvectors[
        :, -SKETCH_COMPONENTS:
    ]

    def compute_sketch(vectors: np.ndarray) -> np.ndarray:
        projected = vectors @ principal_axes
        squared_residuals = np.einsum("ij,ij->i", vectors, vectors) - np.einsum(
            "ij,ij->i", projected, projected
        )
        return np.column_stack([projected, np.sqrt(np.maximum(squared_residuals, 0))])

    return list(map(compute_sketch, matrices))


def _boundary_distances(similarities: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each query's distance to the hyperplane separating its nearest centroid from each other centroid.

    The other cell's members all lie beyond that hyperplane, so this is a lower bound on the distance to them.
    """
    nearest = similarities.argmax(axis=1)
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0.0) + 1e-12)
    return (
        similarities.max(axis=1, keepdims=True) - similarities
    ) / centroid_distances[nearest]


def _stable_argmax(similarities: np.ndarray) -> np.ndarray:
    """Return each row's argmax. Near ties take the lowest index, so floating-point noise cannot change the cell."""
    return (
        similarities >= similarities.max(axis=1, keepdims=True) - TIE_MARGIN
    ).argmax(axis=1)


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = (
        vectors[start : start + CHUNK_ROWS]
        for start in range(0, len(vectors), CHUNK_ROWS)
    )
    return np.concatenate([_stable_argmax(chunk @ centres.T) for chunk in chunks])


def train_centroids(
    vectors: DataFrame,
    on: Sequence[str],
    cell_col: str,
    cell_rows: int | Column,
    samples_per_cell: int = TRAINING_ROWS_PER_CELL,
) -> GroupSummaries:
    """Train up to `MAX_CELLS` centroids per group with spherical k-means, on about `samples_per_cell` rows each.

    A group's sample must fit in one task, so it is capped at roughly `MAX_TRAINING_ROWS`.
    """
    num_cells = F.least(F.ceil(F.col("group_rows") / cell_rows), F.lit(MAX_CELLS))
    sample_size = F.least(num_cells * samples_per_cell, F.lit(MAX_TRAINING_ROWS))
    sample = sample_groups(
        vectors.select(*on, "id", "vector"), on, "id", sample_size, cell_col
    )

    def train(table: pa.Table) -> pa.Table:
        points = np.unique(to_matrix(table["vector"].combine_chunks()), axis=0)
        centroids = np.random.default_rng(0).permutation(points)[
            : table["cells"][0].as_py()
        ]
        for _ in range(TRAINING_ITERATIONS):
            labels = _find_nearest_centroids(points, centroids)
            centroids = normalise_rows(
                np.array(
                    [points[labels == label].sum(axis=0) for label in np.unique(labels)]
                )
            )
        keys = table.select(on).take(np.zeros(len(centroids), np.int64))
        cell_ids = pa.array(range(len(centroids)), pa.int32())
        return keys.append_column(cell_col, cell_ids).append_column(
            "centre", to_binary_array(centroids)
        )

    schema = build_output_schema(vectors, on, f"{cell_col} int, centre binary")
    return GroupSummaries(
        sample.withColumn("cells", num_cells).groupBy(*on).applyInArrow(train, schema),
        on,
        MAX_BROADCAST_CELLS,
    )
