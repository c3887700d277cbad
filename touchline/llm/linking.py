"""Building blocks for exact similarity self-joins that never materialise the matching pairs.

Duplicates are first collapsed into one `node` with a `weight` (its row count) and a `first_id`. Nodes can link only
within their `block`. Each block is partitioned into tiles of bounded size, and each tile pair that may contain a
link is compared in one task. The task emits only link counts and a spanning forest, so even a dense group with a
third of all rows is distributed across the cluster without producing a row per link.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.components import connected_components, union_components
from touchline.operators.frames import get_parallelism
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.operators.ranking import with_running_total
from touchline.session import materialise_as_table


class TileComparison:
    """Holds the `rows` of one or two tiles and the links found among them so far.

    Every row of `left` must be compared with every row of `right`. For a single tile, both slices cover all rows.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [("is_right", "ascending"), ("node", "ascending")]
        ).combine_chunks()
        n_left = rows.num_rows - int(rows["is_right"].to_numpy().sum())
        self.is_single = n_left == rows.num_rows
        self.left, self.right = slice(0, n_left), slice(
            0 if self.is_single else n_left, rows.num_rows
        )
        self.weights = self.rows["weight"].to_numpy()
        self.links = np.zeros(rows.num_rows, np.int64)
        self.roots = np.arange(rows.num_rows)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the components of rows `a[i]` and `b[i]` for each `i`."""
        self.roots = union_components(self.roots, a, b)

    def report(self) -> pa.Table:
        nodes = self.rows["node"].to_numpy()
        columns = {
            "part": self.rows["part"],
            "node": nodes,
            "links": self.links,
            "root": nodes[self.roots],
        }
        return pa.table(columns).filter(self.links > 0)


def collapse_duplicates(rows: DataFrame, id_col: str, *key_cols: str) -> DataFrame:
    """Materialise one row per distinct value of `key_cols`, with its `weight`, `first_id` and `node` id."""
    collapsed = rows.groupBy(*key_cols).agg(
        F.count("*").alias("weight"), F.min(id_col).alias("first_id")
    )
    return materialise_as_table(
        collapsed.withColumn("node", F.monotonically_increasing_id())
    )


def assign_tiles(
    nodes: DataFrame, order_by: Sequence[str], cost: Column, tile_cost: int
) -> DataFrame:
    """Add `tile` by sorting each block by `order_by` and splitting it at every `tile_cost` of cumulative `cost`."""
    with_cost = nodes.withColumn("cost", F.least(cost, F.lit(tile_cost)))
    with_totals = with_running_total(
        with_cost, ["block"], [*order_by, "node"], "cost", "end"
    )
    return materialise_as_table(
        with_totals.selectExpr(*nodes.columns, f"(end - cost) div {tile_cost} AS tile")
    )


def candidate_tile_pairs(
    bounds: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the tile pairs (`left` <= `right`) in each block whose per-tile `bounds` satisfy `may_link`.

    Tiles that share a `known` value are contiguous and already form one component, so their pairs are never generated.
    """
    first = F.nvl2(
        "known", F.max("tile").over(Window.partitionBy("block", "known")) + 1, "tile"
    )
    last = F.max("tile").over(Window.partitionBy("block"))
    left_tiles = bounds.select("block", "tile", "bounds", first, last).toDF(
        "block", "left", "lower", "first", "last"
    )
    left_tiles = left_tiles.where("first <= last").repartition("block", "left")
    left_tiles = left_tiles.withColumn("right", F.explode(F.sequence("first", "last")))
    pairs = left_tiles.join(
        bounds.withColumnRenamed("tile", "right"), ["block", "right"]
    )
    return pairs.where(may_link(F.col("lower"), F.col("bounds"))).select(
        "block", "left", "right"
    )


def components_by_star_contraction(edges: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute `connected_components` for materialised edges (`a`, `b`) that mostly point to a few low-id nodes.

    Each node is first merged into its lowest neighbour. This contracts a star of any size in one distributed step
    and leaves only the edges between stars.
    """
    endpoints = edges.where("a != b").selectExpr(
        "explode(array(a, b)) AS node", "least(a, b) AS hub"
    )
    hubs = materialise_as_table(
        endpoints.groupBy("node").agg(F.min("hub").alias("hub"))
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, hubs.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = edges.drop(endpoint).withColumnRenamed("hub", endpoint)
    hub_components = connected_components(edges, on).withColumnRenamed("node", "hub")
    return lookup_join(hubs, hub_components, ["hub"]).selectExpr(
        "node", "coalesce(component, hub) AS component"
    )


def meet_in_pairs(
    contents: DataFrame,
    tiles: DataFrame,
    pairs: DataFrame,
    search: Callable[[TileComparison], None],
) -> DataFrame:
    """Compare each tile pair and materialise every linked `node` with its `links` count and spanning tree `root`.

    `contents` must have `node`, `weight` and any columns that `search` needs to populate a comparison's links.
    """

    def compare_tiles(rows: pa.Table) -> pa.Table:
        comparison = TileComparison(rows)
        search(comparison)
        return comparison.report()

    n_partitions = max(
        get_parallelism(tiles),
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pair_tiles = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("left", "right")))
    )
    pair_nodes = lookup_join(tiles, pair_tiles, ["block", "tile"], "inner").selectExpr(
        "node",
        "block",
        "left",
        "right",
        "tile != left AS is_right",
        f"pmod(xxhash64(block), {n_partitions}) AS part",
    )
    pair_rows = pair_nodes.join(never_broadcast(contents), "node").repartition(
        n_partitions, "block", "left", "right"
    )
    results = pair_rows.groupBy("block", "left", "right").applyInArrow(
        compare_tiles, "part long, node long, links long, root long"
    )
    return materialise_as_table(results)


def find_node_components(results: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the tile comparison results."""
    return components_by_star_contraction(
        results.selectExpr("part", "node AS a", "root AS b"), ["part"]
    )


def link_nodes(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Add `n_links`, `component` and `component_id` to all `nodes` from the tile comparison results.

    `n_links` counts the rows reported as linked to each of a node's rows. `component_id` is the component's lowest id.
    """
    components = find_node_components(results)
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("lowest"))
    )
    link_counts = results.groupBy("node").agg(F.sum("links").alias("links"))
    linked = lookup_join(components, min_ids, ["component"]).join(link_counts, "node")
    return nodes.join(linked, "node", "left").selectExpr(
        *nodes.columns,
        "coalesce(links, 0) + weight - 1 AS n_links",
        "coalesce(component, node) AS component",
        "coalesce(lowest, first_id) AS component_id",
    )
