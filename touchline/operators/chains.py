"""Chain traversal in a graph where every node has at most one successor."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import max_group_size, union_by_name
from touchline.operators.joins import lookup_join
from touchline.session import materialise_as_table

# If no group has more nodes than this, each group is traversed in a single task.
MAX_LOCAL_NODES = 500_000


def follow_chains(
    nodes: DataFrame, on: Sequence[str], max_local_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Resolve the chain that starts at each node (`id`, `successor`, `weight`).

    A chain ends at a node with no successor, or when it completes a cycle (`closed`).
    Returns `id`, `length`, `last_id`, `closed` and the chain's total `weight`. Chains must not span
    groups of `on`. If any group exceeds `max_local_nodes`, chains are resolved by pointer jumping,
    which doubles the distance covered with every join.
    """
    nodes = materialise_as_table(nodes)
    if max_group_size(nodes, on) <= max_local_nodes:
        schema = "id long, length long, last_id long, closed boolean, weight long"
        return nodes.groupBy(*on).applyInArrow(_traverse_locally, schema)
    cycles = materialise_as_table(_resolve_cycles(nodes))
    initial_chains = nodes.join(cycles, "id", "anti").selectExpr(
        "id", "1L AS length", "id AS last_id", "false AS closed", "weight", "successor"
    )
    return _resolve_by_pointer_jumping(
        initial_chains.unionByName(cycles, allowMissingColumns=True)
    )


def _resolve_cycles(nodes: DataFrame) -> DataFrame:
    """Return the chains of the nodes that lie on a cycle.

    After enough rounds of pointer jumping, terminating chains have dropped out and the rest point at
    exactly the nodes on cycles. Each cycle is identified by its minimum node id.
    """
    jumps = nodes.where("successor IS NOT NULL").selectExpr(
        "id", "successor AS reached", "id AS loop"
    )
    convergence_aggs = [
        F.count("*"),
        F.count_distinct("reached"),
        F.sum(F.col("loop").cast("decimal(38,0)")),
    ]
    previous_stats = None
    current_stats = jumps.agg(*convergence_aggs).first()
    while current_stats != previous_stats:
        next_jumps = jumps.selectExpr(
            "id AS reached", "reached AS further", "loop AS later_loop"
        )
        doubled = lookup_join(jumps, next_jumps, ["reached"], "inner")
        jumps = materialise_as_table(
            doubled.selectExpr(
                "id", "further AS reached", "least(loop, later_loop) AS loop"
            )
        )
        previous_stats = current_stats
        current_stats = jumps.agg(*convergence_aggs).first()
    cycle_nodes = jumps.join(jumps.selectExpr("reached AS id").distinct(), "id").join(
        nodes, "id"
    )
    cycle_totals = cycle_nodes.groupBy("loop").agg(
        F.count("*").alias("length"), F.sum("weight").alias("weight")
    )
    return lookup_join(cycle_nodes.drop("weight"), cycle_totals, ["loop"]).selectExpr(
        "successor AS id", "length", "id AS last_id", "true AS closed", "weight"
    )


def _resolve_by_pointer_jumping(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with its successor's chain until no successors remain."""
    chains = materialise_as_table(chains)
    while not (unresolved := chains.where("successor IS NOT NULL")).isEmpty():
        successor_chains = chains.selectExpr("id AS successor", "struct(*) AS rest")
        extended = lookup_join(unresolved, successor_chains, ["successor"]).selectExpr(
            "id",
            "length + rest.length AS length",
            "rest.last_id",
            "rest.closed",
            "weight + rest.weight AS weight",
            "rest.successor",
        )
        chains = materialise_as_table(
            union_by_name([chains.where("successor IS NULL"), extended])
        )
    return chains.drop("successor")


def _traverse_locally(nodes: pa.Table) -> pa.Table:
    """Visit each node once: follow successors to a chain end, a resolved node or a cycle, then backtrack."""
    ids = nodes["id"].to_pylist()
    successors = dict(zip(ids, nodes["successor"].to_pylist()))
    weights = dict(zip(ids, nodes["weight"].to_pylist()))
    chains: dict[int, tuple[int, int, bool, int]] = {}
    for node in ids:
        positions: dict[int, int] = {}
        while node is not None and node not in chains and node not in positions:
            positions[node] = len(positions)
            node = successors[node]
        path = list(positions)
        if node in positions:
            path, cycle = path[: positions[node]], path[positions[node] :]
            cycle_weight = sum(weights[member] for member in cycle)
            chains.update(
                {
                    successors[member]: (len(cycle), member, True, cycle_weight)
                    for member in cycle
                }
            )
        for member in reversed(path):
            length, last_id, closed, weight = chains.get(
                successors[member], (0, member, False, 0)
            )
            chains[member] = (length + 1, last_id, closed, weight + weights[member])
    columns = map(list, zip(*chains.values()))
    return pa.table(
        [list(chains), *columns], names=["id", "length", "last_id", "closed", "weight"]
    )
