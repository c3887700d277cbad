from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.by_hand import components
from touchline.operators.chains import follow_chains
from touchline.operators.components import connected_components


@pytest.mark.parametrize(
    "finishing_edges", [10**6, 40], ids=["at once", "by contraction"]
)
def test_connected_components_of_path_star_and_random_edges(spark, finishing_edges):
    rng = random.Random(1)
    path = rng.sample(range(1000), 400)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (-1, 3000),
    ]
    edges += [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(80)]
    expected = components({node for a, b in edges if a != b for node in (a, b)}, edges)
    edges_df = spark.createDataFrame(edges, "a long, b long").selectExpr(
        "*", "b >= 3000 AS scope"
    )
    actual_df = connected_components(edges_df, ["scope"], finishing_edges)
    assert sorted(actual_df.collect()) == sorted(expected.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1, "g")], ["a", "b", "scope"]), ["scope"]
    ).isEmpty()


@pytest.mark.parametrize(
    "walked_nodes", [10**6, 0], ids=["walked", "by pointer jumping"]
)
def test_follow_chains_handles_terminal_nodes_cycles_and_paths_into_cycles(
    spark, walked_nodes
):
    rng = random.Random(2)
    successors = {
        node: rng.choice([None, 0, 0, *rng.sample(range(80), 12)]) for node in range(80)
    }
    successors |= dict(pairwise([*range(120, 100, -1), 109])) | {200: 200, 201: 200}

    def traverse_chain(node: int) -> tuple:
        visited = [node]
        while (
            next_node := successors[visited[-1]]
        ) is not None and next_node not in visited:
            visited.append(next_node)
        return node, len(visited), visited[-1], next_node is not None, 3 * sum(visited)

    rows = [("g", node, successor, 3 * node) for node, successor in successors.items()]
    nodes_df = spark.createDataFrame(
        rows, "scope string, id long, successor long, weight long"
    )
    assert sorted(follow_chains(nodes_df, ["scope"], walked_nodes).collect()) == sorted(
        map(traverse_chain, successors)
    )
