from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.graphs import degrees_and_components
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    frame,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.cover_tree import CoverTree, cosine_to_euclidean
from touchline.llm.embedding_dedup import embedding_components, build_tiles_and_pairs


def reference_embedding_components(rows: list[tuple], threshold: float) -> list[dict]:
    vectors = np.zeros((len(rows), 8))
    group_keys = np.full(len(rows), np.nan)
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            vectors[index, : len(vector)], group_keys[index] = np.float32(
                vector
            ), 100 * label + len(vector)
    squared_norms = (vectors**2).sum(axis=1) + np.isnan(group_keys)
    adjacency = (group_keys[:, None] == group_keys) & (
        vectors @ vectors.T / np.sqrt(squared_norms[:, None] * squared_norms)
        >= threshold
    )
    ids = [vec_id for vec_id, *_ in rows]
    return [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, (degree, component_id) in zip(
            ids, degrees_and_components(ids, adjacency)
        )
    ]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Return clusters of varying spread, a chain, scattered points, duplicates, a pair at exactly 0.98 similarity and edge cases."""
    rng = np.random.default_rng(10)
    clusters = [
        rng.normal(size=8) + spread * rng.normal(size=(110, 8))
        for spread in (1e-6, 0.01, 0.1, 0.2, 0.4, 9)
    ]
    angles = np.cumsum(rng.uniform(0.1, 0.21, 25))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 6)])
    points = rng.permutation(
        np.vstack([*clusters, chain, 3 * chain[:5], *[chain[7]] * 30])
    ).tolist()
    rows = [
        (vec_id, point, int(vec_id % 7 == 0)) for vec_id, point in enumerate(points)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e-30, 0.0],
        [3e38, -0.0],
    ]
    edge_cases += [[7.0, 1.0, 0.0], [7.0, 0.0, 1.0]]
    rows += [(-1 - index, vector, 0) for index, vector in enumerate(edge_cases * 2)]
    return [
        *rows,
        rows[3],
        (3, points[9], 0),
        (2000, points[1], None),
        (2001, points[1], None),
        (None, points[1], 0),
    ]


def test_report_matches_all_pairs_comparison(spark, tmp_path, vectors):
    report_df = queries.group_near_duplicate_embeddings(
        spark, write_tables(tmp_path, embeddings=table(vectors, EMBEDDINGS_SCHEMA))
    )
    assert_same_rows(report_df, reference_embedding_components(vectors, 0.98))


def test_finds_all_links_when_labels_span_multiple_tiles(spark, vectors):
    embeddings_df = with_conflicting_columns(
        frame(spark, vectors, EMBEDDINGS_SCHEMA), "node", "weight", "kept", "identity"
    )
    assert_same_rows(
        embedding_components(embeddings_df, 0.9, tile_components=15_000),
        reference_embedding_components(vectors, 0.9),
    )


@pytest.mark.parametrize("clusters", [10, 40])
def test_tiles_of_distant_clusters_are_not_paired(spark, clusters):
    rng = np.random.default_rng(12)
    points = np.repeat(
        rng.normal(size=(clusters, 32)), 200, axis=0
    ) + 0.15 * rng.normal(size=(clusters * 200, 32))
    nodes_df = frame(
        spark,
        [(vec_id, point, 0) for vec_id, point in enumerate(rng.permutation(points))],
        EMBEDDINGS_SCHEMA,
    )
    tiles_df, pairs_df = build_tiles_and_pairs(
        nodes_df.withColumnRenamed("vec_id", "node"),
        cosine_to_euclidean(0.98),
        tile_components=30_000,
    )
    assert (
        tiles_df.count() == len(points)
        and pairs_df.count() < 3 * tiles_df.select("tile").distinct().count()
    )


def test_handles_empty_input(spark):
    assert embedding_components(frame(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.random.default_rng(11).normal(size=(2000, 3)))
    for node in np.flatnonzero(tree.sizes > 8):
        children = tree.children(np.array([node]))
        cover_radius = 2 ** (math.ceil(math.log2(tree.radii[node])) - 1)
        centres = tree.points[tree.centres[children]]
        assert sorted(tree.members(children)[1]) == sorted(
            tree.members(np.array([node]))[1]
        )
        assert tree.centres[node] in tree.centres[children]
        assert (
            tree.radii[children].max()
            <= cover_radius
            < cosine_to_euclidean(centres @ centres.T)[
                np.triu_indices(len(children), 1)
            ].min()
        )
