"""Connected components of a graph given as edges between integer nodes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import max_group_size
from touchline.operators.joins import lookup_join
from touchline.session import materialise_as_table

# A group with at most this many edges (8 MB) needs no further contraction.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, on: Sequence[str], finishing_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with the minimum node id in its `component`.

    Components must not span groups of `on`. In each iteration, every node merges into the neighbour with
    the lowest hash, unless its own is lower. This contracts the graph by a constant factor regardless of
    path length, and partial aggregation handles high-degree nodes (based on Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once no group exceeds `finishing_edges`, each is
    solved in a single task and the labels are propagated back to the merged nodes.
    """
    edges = _deduplicate_edges(edges, on)
    contractions: list[DataFrame] = []
    while max_group_size(edges, on) > finishing_edges:
        contractions.append(
            materialise_as_table(_elect_leaders(edges, seed=len(contractions)))
        )
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _deduplicate_edges(edges, on)

    labels = materialise_as_table(
        edges.groupBy(*on).applyInArrow(_finish, "node long, component long")
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        labelled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = materialise_as_table(
            labelled.selectExpr("node", "coalesce(component, leader) AS component")
        )
    min_node_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return lookup_join(labels, min_node_ids, ["component"]).selectExpr(
        "node", "lowest AS component"
    )


def _deduplicate_edges(edges: DataFrame, on: Sequence[str]) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        *on, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise_as_table(canonical_edges.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> str:
        return f"named_struct('hash', xxhash64({seed}, {endpoint}), 'node', {endpoint})"

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({build_sort_key('a')}, {build_sort_key('b')}) AS draw",
        )
        .groupBy("node")
        .agg(F.expr("min(draw).node AS leader"))
    )


def _finish(edges: pa.Table) -> pa.Table:
    nodes, node_idx = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                union_components(np.arange(len(nodes)), *node_idx.reshape(2, -1))
            ],
        }
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges (`a`, `b`) to the components in `roots` and return the minimum node of each node's component.

    Runs union-find within a task: each root is linked to the lowest adjacent root and paths are
    compressed, until no edge connects two components.
    """
    roots = roots.copy()
    while np.any(spans_components := roots[a] != roots[b]):
        a = roots[a[spans_components]]
        b = roots[b[spans_components]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots
