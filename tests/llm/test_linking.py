from __future__ import annotations

import numpy as np

from tests.llm.graphs import degrees_and_components
from touchline.llm import linking


def test_star_contraction_finds_components_and_fully_contracts_stars(
    spark, monkeypatch
):
    star_edges = [(leaf, 100) for leaf in range(100, 300)]
    edges = [
        *star_edges,
        *map(tuple, np.random.default_rng(19).integers(0, 100, (70, 2)).tolist()),
        (300, 300),
    ]
    adjacency = np.eye(301, dtype=bool)
    adjacency[tuple(zip(*edges))] = True
    node_stats = degrees_and_components(list(range(301)), adjacency | adjacency.T)
    remaining_edges = []
    original_connected_components = linking.connected_components

    def spy_connected_components(edges_df, on):
        remaining_edges.extend(edges_df.where("a != b").collect())
        return original_connected_components(edges_df, on)

    monkeypatch.setattr(linking, "connected_components", spy_connected_components)
    components_df = linking.components_by_star_contraction(
        spark.createDataFrame(edges, "a long, b long"), []
    )
    assert sorted(components_df.collect()) == [
        (node, component_id)
        for node, (degree, component_id) in enumerate(node_stats)
        if degree
    ]
    assert max(map(max, remaining_edges)) < 100
