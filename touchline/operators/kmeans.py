"""Per-group k-means, where each pass over the data updates the clusters of all groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_list_array,
    to_matrix,
    to_values,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import top_k_per_group
from touchline.operators.sampling import sample_groups
from touchline.operators.summaries import GroupSummaries, summarise_groups
from touchline.session import materialise

# Sample size for the initial centroids. It affects which local optimum is reached, but not the convergence
# criterion, which is always checked on all rows.
WARM_START_ROWS = 8192
MAX_ITERATIONS = 100

# Clustering has converged once at most this fraction of each group is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.01

# A group's state holds three vectors per cluster, or tens of kilobytes in total.
MAX_BROADCAST_GROUPS = 1000

# Each pass outputs the centroids used for assignment, plus totals for the new clusters and the initial assignment.
ITERATION_REDUCERS = {
    "centres": np.fmax,
    "sums": np.add,
    "counts": np.add,
    "start_sums": np.add,
    "start_counts": np.add,
}


class ClusterTotals(NamedTuple):
    """Vector sum and count for each cluster."""

    sums: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, labels: np.ndarray, k: int) -> ClusterTotals:
        membership = np.eye(k)[labels]
        return cls(membership.T @ points, membership.sum(axis=0))

    @classmethod
    def read(cls, state: pa.RecordBatch, prefix: str = "") -> ClusterTotals:
        counts = to_matrix(state[f"{prefix}counts"])[0]
        return cls(to_matrix(state[f"{prefix}sums"]).reshape(len(counts), -1), counts)

    def as_columns(self, prefix: str = "") -> dict[str, pa.Array]:
        return {
            prefix + name: to_list_array(values.reshape(1, -1))
            for name, values in self._asdict().items()
        }

    def means(self) -> np.ndarray:
        """Return each cluster's mean, or NaN for an empty cluster."""
        return self.sums / np.where(self.counts > 0, self.counts, np.nan)[:, None]

    def explained(self) -> float:
        """Return the sum of squares explained by the cluster means; higher is a better fit."""
        return float(np.nansum(self.sums * self.means()))


def cluster_groups(
    vectors: DataFrame,
    on: Sequence[str],
    k: int,
    warm_start_rows: int = WARM_START_ROWS,
    max_passes: int = MAX_ITERATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Split each group of (`id`, `vector`, `start`) into at most `k` clusters.

    `start` is an initial assignment with labels below `k`; the result is guaranteed to fit at least as well.
    Centroids trained on a sample are refined on all rows until convergence. Raises RuntimeError if that
    takes more than `max_passes`.

    Returns the assignments (`id`, `on`, `cluster_no`, `distance` to the mean) and the means (`on`,
    `cluster_no`, `members`, `mean`). Clusters are numbered from 0 in order of their minimum id.
    """
    state = GroupSummaries(
        _warm_start(vectors, on, k, warm_start_rows), on, MAX_BROADCAST_GROUPS
    )
    for _ in range(max_passes):
        state = GroupSummaries(
            _reassign_clusters(vectors, state, on, k), on, MAX_BROADCAST_GROUPS
        )
        assignments = materialise(_get_cluster_assignments(vectors, state, on, k))
        misplaced_rates = assignments.groupBy(*on).agg(
            F.expr("avg(int(misplaced)) AS share")
        )
        if misplaced_rates.where(F.col("share") > CONVERGENCE_TOLERANCE).isEmpty():
            break
    else:
        raise RuntimeError(f"the clusters have not settled after {max_passes} passes")

    min_ids = assignments.groupBy(*on, "cluster").agg(F.min("id").alias("first_id"))
    cluster_numbers = top_k_per_group(min_ids, on, ["first_id"], k).selectExpr(
        *on, "cluster", "place - 1 AS cluster_no"
    )
    totals = lookup_join(
        cluster_numbers,
        state.frame.selectExpr("*", f"int(size(sums) / {k}) AS width"),
        on,
        nulls_match=True,
    )
    mean_expr = "transform(slice(sums, cluster * width + 1, width), total -> total / counts[cluster]) AS mean"
    return (
        lookup_join(
            assignments, cluster_numbers, [*on, "cluster"], nulls_match=True
        ).select("id", *on, "cluster_no", "distance"),
        totals.selectExpr(
            *on, "cluster_no", "bigint(counts[cluster]) AS members", mean_expr
        ),
    )


def _warm_start(
    vectors: DataFrame, on: Sequence[str], k: int, sample_size: int
) -> DataFrame:
    """Run k-means on a sample, seeding each empty cluster by splitting the highest-SSE one along its principal axis."""

    def train(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("id")
        points = to_matrix(sample["vector"].combine_chunks())
        labels = sample["start"].to_numpy().copy()
        initial_totals = ClusterTotals.of(points, labels, k)
        for empty_cluster in np.flatnonzero(initial_totals.counts == 0):
            residuals = points - ClusterTotals.of(points, labels, k).means()[labels]
            split_idx = np.flatnonzero(
                labels == np.bincount(labels, (residuals**2).sum(axis=1)).argmax()
            )
            principal_axis = np.linalg.eigh(
                residuals[split_idx].T @ residuals[split_idx]
            ).eigenvectors[:, -1]
            labels[split_idx[residuals[split_idx] @ principal_axis > 0]] = empty_cluster
        for _ in range(MAX_ITERATIONS):
            labels, previous_labels = (
                _find_nearest_centroids(
                    points, ClusterTotals.of(points, labels, k).means()
                ),
                labels,
            )
            if np.array_equal(labels, previous_labels):
                break
        state_cols = ClusterTotals.of(
            points, labels, k
        ).as_columns() | initial_totals.as_columns("start_")
        return pa.table(select_columns(sample.slice(0, 1), on) | state_cols)

    schema = build_output_schema(
        vectors,
        on,
        ", ".join(
            f"{name} array<double>" for name in ITERATION_REDUCERS if name != "centres"
        ),
    )
    return (
        sample_groups(vectors, on, "id", sample_size, "warm start")
        .groupBy(*on)
        .applyInArrow(train, schema)
    )


def _reassign_clusters(
    vectors: DataFrame, state: GroupSummaries, on: Sequence[str], k: int
) -> DataFrame:
    """Run one k-means iteration from the previous means, or from the initial assignment's means if they fit better."""

    def compute_partial_totals(
        batch: pa.RecordBatch, group_state: pa.RecordBatch
    ) -> Iterator[Columns]:
        centroids = max(
            ClusterTotals.read(group_state),
            ClusterTotals.read(group_state, "start_"),
            key=ClusterTotals.explained,
        ).means()
        points = to_matrix(batch["vector"])
        yield (
            select_columns(batch.slice(0, 1), on)
            | {"centres": to_list_array(centroids.reshape(1, -1))}
            | ClusterTotals.of(
                points, _find_nearest_centroids(points, centroids), k
            ).as_columns()
            | ClusterTotals.of(points, to_values(batch["start"]), k).as_columns(
                "start_"
            )
        )

    schema = build_output_schema(
        vectors, on, ", ".join(f"{name} array<double>" for name in ITERATION_REDUCERS)
    )
    return summarise_groups(
        state.apply(vectors, compute_partial_totals, schema), on, ITERATION_REDUCERS
    )


def _get_cluster_assignments(
    vectors: DataFrame, state: GroupSummaries, on: Sequence[str], k: int
) -> DataFrame:
    """Return each row's latest cluster. A whole group is flagged `misplaced` while its initial assignment fits better."""

    def assign_batch(
        batch: pa.RecordBatch, group_state: pa.RecordBatch
    ) -> Iterator[Columns]:
        points = to_matrix(batch["vector"])
        totals = ClusterTotals.read(group_state)
        labels = _find_nearest_centroids(
            points, to_matrix(group_state["centres"]).reshape(k, -1)
        )
        is_worse_than_initial = totals.explained() < ClusterTotals.read(
            group_state, "start_"
        ).explained() * (1 - 1e-12)
        yield select_columns(batch, ["id", *on]) | {
            "cluster": labels,
            "distance": np.linalg.norm(points - totals.means()[labels], axis=1),
            "misplaced": (_find_nearest_centroids(points, totals.means()) != labels)
            | is_worse_than_initial,
        }

    schema = build_output_schema(
        vectors, ["id", *on], "cluster int, distance double, misplaced boolean"
    )
    return state.apply(vectors, assign_batch, schema)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid.

    Distances are rounded so that floating-point noise cannot split identical vectors across tied centroids.
    """
    distances = np.round((centroids**2).sum(axis=1) - 2 * points @ centroids.T, 9)
    return np.nanargmin(distances, axis=1)
