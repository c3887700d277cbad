"""Playing style clustering and principal component analysis (PCA) of each season's feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import ROLES, role
from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_list_array,
    to_matrix,
)
from touchline.operators.kmeans import cluster_groups
from touchline.operators.moments import Moments, compute_group_moments
from touchline.operators.summaries import GroupSummaries
from touchline.plans.features import FeatureSpace
from touchline.session import materialise
from touchline.sources.stored_table import StoredTable

SEASON_KEY = ["season"]
NUM_STYLES = 8
NUM_COMPONENTS = 16

# Features lie in [0, 1], so a variance below this is rounding noise.
VARIANCE_TOLERANCE = 1e-13

# A season's mean and components are about 25 kB.
MAX_BROADCAST_SEASONS = 2000


def cluster_playing_styles(
    entries: DataFrame, output_dir: str, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Cluster each season's entries into playing styles and store the centroids as `style_means`.

    K-means is initialised from the roles, so the styles never fit a season worse than the roles do.
    """
    initial_cluster = (
        F.coalesce(F.array_position(F.lit(list(ROLES)), role()), F.lit(0)) % num_styles
    )
    vectors = materialise(
        FeatureSpace(entries, [initial_cluster.alias("start")]).vectors()
    )
    assignments, centroids = cluster_groups(vectors, SEASON_KEY, num_styles)
    StoredTable(
        entries.sparkSession, f"{output_dir}/style_means", SEASON_KEY
    ).replace_partitions(centroids)
    return assignments.withColumnRenamed("id", "entry_id")


def compute_principal_components(
    entries: DataFrame, output_dir: str, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Compute each entry's per-season PCA scores and the fraction of its centred squared norm that they retain.

    Each season's mean and principal axes are stored as `principal_components`.
    """
    vectors = materialise(FeatureSpace(entries).vectors())
    model_schema = "season string, mean array<double>, variances array<double>, directions array<array<double>>"

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [
                    {"season": row["season"]}
                    | _compute_principal_axes(Moments.of(row), num_components)
                ]
            )

    def project(batch: pa.RecordBatch, model: pa.RecordBatch) -> Iterator[Columns]:
        centred = to_matrix(batch["vector"]) - to_matrix(model["mean"])
        scores = centred @ to_matrix(model["directions"].flatten()).T
        sq_norm, projected_sq_norm = (
            np.einsum("ij,ij->i", matrix, matrix) for matrix in (centred, scores)
        )
        retained_ratio = np.minimum(
            np.divide(
                projected_sq_norm,
                sq_norm,
                out=np.ones_like(projected_sq_norm),
                where=sq_norm > 0,
            ),
            1.0,
        )
        output_columns = {
            "scores": to_list_array(scores),
            "centred_norm": np.sqrt(sq_norm),
            "kept_share": retained_ratio,
        }
        yield select_columns(batch, ["id", "season"]) | output_columns

    table = StoredTable(
        entries.sparkSession, f"{output_dir}/principal_components", SEASON_KEY
    )
    table.replace_partitions(
        compute_group_moments(vectors, SEASON_KEY).mapInArrow(fit, model_schema)
    )
    schema = build_output_schema(
        vectors,
        ["id", "season"],
        "scores array<double>, centred_norm double, kept_share double",
    )
    projected = GroupSummaries(table.read(), SEASON_KEY, MAX_BROADCAST_SEASONS).apply(
        vectors, project, schema
    )
    return projected.withColumnRenamed("id", "entry_id")


def _compute_principal_axes(moments: Moments, num_components: int) -> dict[str, list]:
    """Compute the directions of greatest variance, each signed so that its largest-magnitude element is positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    variances = np.zeros(num_components)
    directions = np.zeros((num_components, len(eigenvalues)))
    for rank, index in enumerate(
        np.flatnonzero(eigenvalues > VARIANCE_TOLERANCE)[::-1][:num_components]
    ):
        direction = eigenvectors[:, index]
        variances[rank] = eigenvalues[index]
        directions[rank] = direction * np.sign(direction[np.abs(direction).argmax()])
    return {
        "mean": moments.mean.tolist(),
        "variances": variances.tolist(),
        "directions": directions.tolist(),
    }
