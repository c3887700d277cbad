"""Exercise the code paths for large groups on small data by lowering the size thresholds."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.by_hand.players import rank_neighbours
from tests.comparing import assert_same_rows
from touchline.operators.batches import to_binary_array, normalise_rows
from touchline.operators.kmeans import cluster_groups
from touchline.operators.list_places import compute_pair_ranks
from touchline.operators.pivots import iter_radius_candidates
from touchline.operators.vector_search import SearchSizes, TopK

BROADCAST_SIZES = SearchSizes(candidate_block=50)
TILED_SIZES = SearchSizes(query_block=70, candidate_block=50, broadcast_queries=0)
INDEXED_SIZES = SearchSizes(
    query_block=70,
    candidate_block=50,
    broadcast_queries=0,
    cell_rows=20,
    index_from=40,
    index_levels=1,
)
NESTED_INDEX_SIZES = SearchSizes(cell_rows=100, index_from=40, index_levels=2)


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Clustered unit vectors. About a third are duplicates of one vector, and a few are zero."""
    rng = np.random.default_rng(1)
    points = rng.random((6, 8))[rng.integers(6, size=400)] ** 3 + 0.2 * rng.random(
        (400, 8)
    )
    points[rng.random(400) < 1 / 3] = points[0]
    points[[5, 77, 399]] = 0
    return normalise_rows(points)


@pytest.fixture(scope="module")
def vectors(spark, points):
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(400),
                "scope": ["g"] * 400,
                "vector": to_binary_array(points),
            }
        )
    )


@pytest.mark.parametrize(
    "sizes",
    [BROADCAST_SIZES, TILED_SIZES, INDEXED_SIZES, NESTED_INDEX_SIZES],
    ids=["broadcast", "tiled", "indexed", "nested"],
)
def test_top_k_is_exact(vectors, points, sizes):
    actual = TopK(vectors, ["scope"], 5, sizes=sizes).search(
        vectors.withColumnRenamed("id", "query_id")
    )
    cosines = points @ points.T
    expected = [
        {
            "query_id": query_id,
            "id": neighbour_id,
            "place": rank,
            "similarity": float(cosines[query_id, neighbour_id]),
        }
        for query_id in range(len(points))
        for rank, neighbour_id in enumerate(rank_neighbours(cosines, query_id)[:5], 1)
    ]
    assert_same_rows(actual.select("query_id", "id", "place", "similarity"), expected)


@pytest.mark.parametrize(
    ("limit", "sizes"), [(None, TILED_SIZES), (6, TILED_SIZES), (None, INDEXED_SIZES)]
)
def test_pair_ranks_match_brute_force_ranking(spark, vectors, points, limit, sizes):
    cosines = points @ points.T
    rankings = {query: rank_neighbours(cosines, query) for query in range(12)}
    pairs = [
        (query, neighbour)
        for query, ranking in rankings.items()
        for neighbour in (ranking if query < 6 else ranking[:40:3])
    ]
    pairs_df = spark.createDataFrame(
        [(*pair, float(cosines[pair])) for pair in pairs],
        ["query_id", "id", "similarity"],
    )
    expected = sorted(
        (query, neighbour, rankings[query].index(neighbour) + 1)
        for query, neighbour in pairs
    )
    actual = compute_pair_ranks(pairs_df, vectors, ["scope"], limit, sizes)
    assert sorted(actual.collect()) == [
        pair for pair in expected if limit is None or pair[2] <= limit
    ]


def test_radius_candidates_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 12))
    queries, candidates = np.split(
        centres[rng.integers(20, size=7000)] + rng.normal(0, 0.3, (7000, 12)), [3000]
    )
    queries[:1000], radii = candidates[0], rng.uniform(0, 1.5, 3000)
    pair_counts = np.zeros((3000, 4000), np.int8)
    for rows, columns in iter_radius_candidates(queries, radii, candidates):
        pair_counts[np.ix_(rows, columns)] += 1
        assert len(rows) <= 256
    squared_distances = (
        (queries**2).sum(axis=1)[:, None]
        + (candidates**2).sum(axis=1)
        - 2 * queries @ candidates.T
    )
    assert (
        pair_counts[squared_distances <= radii[:, None] ** 2] == 1
    ).all() and pair_counts.mean() < 0.25


def test_clustering_raises_when_not_converged(vectors):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_groups(
            vectors.selectExpr("*", "id % 2 AS start"),
            ["scope"],
            4,
            warm_start_rows=3,
            max_passes=1,
        )


def test_clustering_converges_and_reduces_inertia_from_poor_warm_start(vectors, points):
    assignments, centroids = cluster_groups(
        vectors.selectExpr("*", "id % 2 AS start"), ["scope"], 4, warm_start_rows=6
    )
    assignments, centroids = assignments.toArrow().sort_by(
        "id"
    ), centroids.toArrow().sort_by("cluster_no")
    labels = assignments["cluster_no"].to_numpy()
    expected_centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(centroids.num_rows)]
    )
    distances = np.linalg.norm(points[:, None] - expected_centroids, axis=2)
    assert np.allclose(centroids["mean"].to_pylist(), expected_centroids)
    assert np.allclose(
        assignments["distance"], distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    initial_inertia = sum(points[start::2].var(axis=0).sum() * 200 for start in (0, 1))
    assert (assignments["distance"].to_numpy() ** 2).sum() <= initial_inertia
