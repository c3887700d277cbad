"""Exact near-duplicate detection for embeddings using dual cover-tree traversal.

Identical vectors are collapsed into one node. For a label too large for one task, the upper levels of a cover tree
are built from a sample. Each vector is assigned to the nearest of its lowest nodes, the *anchors*, and the vectors
are partitioned into tiles in tree order. Two tiles are compared only if their anchors' covering radii allow a link,
in which case their own cover trees are traversed together (`cover_tree`). The sample only affects partitioning; the
radii cover every vector.

Clusters are pruned or accepted as a whole. No exact bound can prune vectors spread uniformly over many dimensions;
for those, the search becomes a tiled matrix product that is quadratic in the number of vectors with that label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    link_similar_vectors,
)
from touchline.llm.linking import (
    TileComparison,
    assign_tiles,
    collapse_duplicates,
    link_nodes,
    meet_in_pairs,
)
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
from touchline.operators.sampling import sample_groups
from touchline.operators.summaries import GroupSummaries
from touchline.session import materialise_as_table

THRESHOLD = 0.98
# Maximum vector components per tile. Each vector also adds a fixed overhead, which bounds the vectors per tile.
TILE_COMPONENTS = 2_000_000
VECTOR_OVERHEAD = 200
SAMPLED_PER_TILE, MOST_SAMPLED = 32, 2048
BROADCAST_ANCHORS = 8192
# Anchor radius, as a multiple of the maximum distance between two linked vectors.
ANCHOR_RADIUS_FACTOR = 2
ROWS_PER_BATCH = 1024


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity is
    at least `threshold`. `component_id` is the lowest id in the connected component, and `kept` marks that id's row.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Duplicate rows link to each other and get the same results. A row with a null id links normally but
    never supplies the component id. Other columns are ignored, and empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    # NaN sorts above infinity, and `array_contains` returns null if the array contains a null but not the value.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (
        F.isnotnull("label")
        & ~F.array_contains("embedding", math.inf)
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    fingerprint = F.struct(
        *[
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    nodes = collapse_duplicates(
        embeddings.where(is_valid), "vec_id", "label", "embedding"
    )
    tiles, pairs = build_tiles_and_pairs(
        nodes, float(cosine_to_euclidean(threshold)) + TOLERANCE, tile_components
    )
    contents = nodes.select("node", "weight", "embedding")

    def search(comparison: TileComparison) -> None:
        link_similar_vectors(comparison, _vectors(comparison.rows), threshold)

    keyed_nodes = nodes.select(
        "node", "weight", "first_id", fingerprint.alias("identity")
    )
    linked = link_nodes(keyed_nodes, meet_in_pairs(contents, tiles, pairs, search))
    rows = embeddings.select("vec_id", F.when(is_valid, fingerprint).alias("identity"))
    component = "bigint(coalesce(component_id, vec_id))"
    return lookup_join(rows, linked, ["identity"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        f"{component} AS component_id",
        f"vec_id <=> {component} AS kept",
    )


def build_tiles_and_pairs(
    nodes: DataFrame, max_distance: float, tile_components: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `node`'s `block` and `tile`, and the candidate tile pairs (`left` <= `right`).

    A pair is a candidate if it may contain two vectors within `max_distance` of each other.
    """
    blocks = nodes.selectExpr(
        "node",
        "embedding",
        "size(embedding) AS size",
        "concat_ws(':', size(embedding), label) AS block",
    )
    cost = F.col("size") + VECTOR_OVERHEAD
    sizes = materialise_as_table(
        blocks.groupBy("block").agg(
            F.ceil(F.sum(cost) / tile_components).alias("tiles")
        )
    )
    large_blocks = sizes.where("tiles > 1")
    single_tiles = lookup_join(blocks, large_blocks, ["block"], "anti").selectExpr(
        "node", "block", "0L AS tile"
    )
    self_pairs = sizes.where("tiles = 1").selectExpr(
        "block", "0L AS left", "0L AS right"
    )
    if large_blocks.isEmpty():
        return single_tiles, self_pairs

    large_block_nodes = lookup_join(blocks, large_blocks, ["block"], "inner")
    anchors = _select_anchors(large_block_nodes, ANCHOR_RADIUS_FACTOR * max_distance)
    anchored = _assign_nearest_anchor(
        large_block_nodes, anchors, ANCHOR_RADIUS_FACTOR * max_distance
    )
    tiles = assign_tiles(anchored, ["ring", "distance"], cost, tile_components)
    return single_tiles.union(tiles.select(single_tiles.columns)), self_pairs.union(
        _find_nearby_tile_pairs(tiles, anchors.frame, max_distance)
    )


def _select_anchors(nodes: DataFrame, radius: float) -> GroupSummaries:
    def build_anchors(sample: pa.Table) -> pa.Table:
        tree = CoverTree(_vectors(sample.sort_by("node")))
        centres = tree.points[tree.centres[tree.level(radius)]]
        ids = np.arange(len(centres))
        return pa.table(
            {
                "block": sample["block"][: len(centres)],
                "anchor": ids,
                "centre": to_binary_array(centres),
            }
        )

    sample_size = F.least(F.col("tiles") * SAMPLED_PER_TILE, F.lit(MOST_SAMPLED))
    samples = sample_groups(nodes, ["block"], "node", sample_size, "anchors").groupBy(
        "block"
    )
    anchors = samples.applyInArrow(
        build_anchors, "block string, anchor long, centre binary"
    )
    return GroupSummaries(anchors, ["block"], BROADCAST_ANCHORS)


def _assign_nearest_anchor(
    nodes: DataFrame, anchors: GroupSummaries, radius: float
) -> DataFrame:
    """Return each node with its nearest `anchor`, its `distance` to that anchor, and its `ring`.

    An anchor's nodes beyond `radius` form a separate ring that sorts after all inner rings, so that outliers do not
    inflate the radii of compact tiles.
    """

    def assign_anchors(
        rows: pa.RecordBatch, block_anchors: pa.RecordBatch
    ) -> Iterator[Columns]:
        for batch in (
            rows.slice(start, ROWS_PER_BATCH)
            for start in range(0, rows.num_rows, ROWS_PER_BATCH)
        ):
            cosines = (
                normalise_rows(_vectors(pa.table(batch)))
                @ to_matrix(block_anchors["centre"]).T
            )
            anchor = to_values(block_anchors["anchor"])[cosines.argmax(axis=1)]
            distance = cosine_to_euclidean(cosines.max(axis=1))
            ring = anchor + block_anchors.num_rows * (distance > radius)
            yield select_columns(batch, passthrough_cols) | {
                "anchor": anchor,
                "ring": ring,
                "distance": distance,
            }

    passthrough_cols = ["node", "block", "size"]
    schema = build_output_schema(
        nodes, passthrough_cols, "anchor long, ring long, distance double"
    )
    return materialise_as_table(anchors.apply(nodes, assign_anchors, schema))


def _find_nearby_tile_pairs(
    tiles: DataFrame, anchors: DataFrame, max_distance: float
) -> DataFrame:
    """Find candidate pairs by testing each tile's ring segments against whole rings, without listing pruned pairs."""
    segments = tiles.groupBy("block", "anchor", "ring", "tile").agg(
        F.max("distance").alias("radius")
    )
    rings = segments.groupBy("block", "anchor", "ring").agg(
        F.max("radius").alias("radius"),
        F.min("tile").alias("first"),
        F.max("tile").alias("last"),
    )

    def find_tile_spans(
        batch: pa.RecordBatch, block_rings: pa.RecordBatch
    ) -> Iterator[Columns]:
        radii, first, last = (
            to_values(block_rings[name]) for name in ("radius", "first", "last")
        )
        centres = to_matrix(block_rings["centre"])
        indices = to_values(pc.index_in(batch["ring"], block_rings["ring"]))
        for index, radius, tile in zip(
            indices, to_values(batch["radius"]), to_values(batch["tile"])
        ):
            is_near = (
                cosine_to_euclidean(centres @ centres[index])
                <= radius + radii + max_distance
            ) & (last >= tile)
            spans = np.unique(
                np.column_stack([np.maximum(first, tile), last])[is_near], axis=0
            )
            left = {
                "block": pa.repeat(batch["block"][0], len(spans)),
                "left": np.full(len(spans), tile),
            }
            yield left | {"first": spans[:, 0], "last": spans[:, 1]}

    ring_bounds = GroupSummaries(
        lookup_join(rings, anchors, ["block", "anchor"]),
        ["block"],
        2 * BROADCAST_ANCHORS,
    )
    spans = ring_bounds.apply(
        segments,
        find_tile_spans,
        build_output_schema(segments, ["block"], "left long, first long, last long"),
    ).distinct()
    return materialise_as_table(
        spans.selectExpr(
            "block", "left", "explode(sequence(first, last)) AS right"
        ).distinct()
    )


def _vectors(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two so squaring does not overflow or underflow."""
    vectors = to_matrix(rows["embedding"].combine_chunks()).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
