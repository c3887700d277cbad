"""Exact Jaccard similarity self-join of documents on word shingles.

1. Rows with identical texts are collapsed into one node.
2. Two lossless filters (`shingles`) exclude texts that cannot link and split the rest into blocks with no links
   between them. They only partition the work and do not generate pairs.
3. Within a block, R-trees over count vectors (`count_tree`) find candidate pairs, which are then verified.
4. The tiles' spanning forests are merged (`linking`).

Finding components does not require every link. In a large block, adjacent tiles are compared first. This connects
a group of near-duplicates, so its remaining tile pairs can be skipped. The cost is linear in the size of the corpus
and of such groups. It is quadratic only in the unlinked texts within a block, or when every link must be counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lists
from touchline.llm.count_tree import link_similar_sets
from touchline.llm.linking import (
    find_node_components,
    assign_tiles,
    collapse_duplicates,
    link_nodes,
    meet_in_pairs,
    candidate_tile_pairs,
)
from touchline.llm.shingles import (
    find_isolated_texts,
    assign_prefix_blocks,
    build_shingle_sets,
)
from touchline.llm.texts import map_texts, text_digest, text_or_empty
from touchline.operators.frames import union_by_name
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.session import materialise_as_table

SHINGLE_WORDS = 5
PERCENT = 75
# Maximum shingles per tile. Each set also adds a fixed overhead, which bounds the sets per tile.
TILE_SHINGLES = 600_000
SET_OVERHEAD = 400
# Blocks with at most this many tiles skip the adjacent-tile pass and compare their tiles pairwise.
FEW_TILES = 4


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    count_links: bool = True,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row, plus `n_links` if `count_links` is set.

    A document's shingle set holds its distinct sequences of `width` whitespace-separated words, with A-Z lowercased;
    a shorter text is a single shingle. Shingles are identified by 64-bit hashes. Two rows are linked if their
    Jaccard similarity is at least `percent` / 100, and `component_id` is the lowest id in the connected component.

    A null, empty or blank text has no shingles and no links. Rows are compared by their own text, so duplicate rows
    link to each other. A row with a null id links normally but never supplies the component id. Other columns are
    ignored, and empty input gives empty output.
    """
    linked = _assign_components(docs, width, percent, count_links, tile_shingles).drop(
        "digest", "component"
    )
    return linked if count_links else linked.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep all unlinked rows and the one row with the lowest id in each component. Rows are returned unchanged."""
    linked = _assign_components(docs, width, percent, count_links=False).where(
        "n_links > 0"
    )
    variants = materialise_as_table(
        linked.groupBy("component", "doc_id", "digest").agg(F.count("*").alias("rows"))
    )
    sort_key = "struct(doc_id IS NULL AS is_nameless, doc_id, digest)"
    representatives = variants.groupBy("component").agg(
        F.expr(f"min({sort_key}) AS leader")
    )
    status_expr = f"CASE WHEN {sort_key} != leader THEN 'dropped' WHEN rows > 1 THEN 'repeated' END AS fate"
    statuses = lookup_join(variants, representatives, ["component"]).selectExpr(
        "doc_id", "digest", status_expr
    )
    statuses = broadcast_if_small(statuses.where("fate IS NOT NULL"))

    wrapped = docs.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    with_status = lookup_join(wrapped, statuses, ["doc_id", "digest"], nulls_match=True)
    deduplicated = with_status.where("fate IS NULL")
    if not statuses.where("fate = 'repeated'").isEmpty():
        deduplicated = deduplicated.unionByName(
            with_status.where("fate = 'repeated'").dropDuplicates(["digest"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame,
    width: int,
    percent: int,
    count_links: bool,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign rows to components, including the text `digest` and a `component` number that is unique even if ids repeat.

    Without `count_links`, `n_links` only indicates whether a row has any links.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and at most at 100")
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    rows = materialise_as_table(
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    )
    nodes = collapse_duplicates(rows, "doc_id", "digest")
    isolated = materialise_as_table(
        find_isolated_texts(
            texts, rows.agg(F.sum("bytes")).first()[0] or 0, width, percent
        )
    )
    sets = _materialise_shingle_sets(
        texts, nodes.join(isolated, "digest", "anti"), width
    )

    blocks = assign_prefix_blocks(sets, percent).join(
        sets.select("node", "n_shingles"), "node"
    )
    sizes = isolated.unionByName(sets.select("digest", "n_shingles"))
    linked = link_nodes(
        nodes, _search_blocks(blocks, sets, percent, count_links, tile_shingles)
    ).join(sizes, "digest")
    return lookup_join(rows, linked, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
        "if(n_shingles = 0, 0, n_links) AS n_links",
        "digest",
        "component",
    )


def _search_blocks(
    blocks: DataFrame, sets: DataFrame, percent: int, count_links: bool, tile_cost: int
) -> DataFrame:
    """Run the required tile comparisons in each block and return their combined results."""
    cost = F.col("n_shingles") + SET_OVERHEAD
    search = partial(link_similar_sets, percent=percent, count_links=count_links)
    compare_tiles = partial(
        meet_in_pairs, sets.select("node", "weight", "shingles"), search=search
    )
    tiles = assign_tiles(blocks, ["n_shingles"], cost, tile_cost)
    results = []
    large_blocks = tiles.where(F.col("tile") >= FEW_TILES).select("block").distinct()
    if count_links or large_blocks.isEmpty():
        tiles = tiles.withColumn("known", F.lit(None).cast("long"))
    else:
        right_tiles = lookup_join(
            tiles.select("block", "tile").distinct(), large_blocks, ["block"], "semi"
        ).where("tile > 0")
        results.append(
            compare_tiles(
                tiles,
                right_tiles.selectExpr("block", "tile - 1 AS left", "tile AS right"),
            )
        )
        joined = materialise_as_table(
            blocks.join(find_node_components(results[0]), "node", "left")
        )
        groups = joined.groupBy("component").agg(
            F.when(F.sum(cost) > tile_cost, F.col("component")).alias("known")
        )
        marked = lookup_join(joined, groups.dropna(), ["component"]).drop("component")
        tiles = assign_tiles(marked, ["known", "n_shingles"], cost, tile_cost)

    def passes_size_filter(left: Column, right: Column) -> Column:
        max_overlap = F.least(left["largest"], right["largest"])
        min_union = F.greatest(left["smallest"], right["smallest"])
        return 100 * max_overlap >= percent * min_union

    bounds = tiles.groupBy("block", "tile").agg(
        F.struct(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        ).alias("bounds"),
        F.expr(
            "if(count(known) = count(*) AND min(known) = max(known), min(known), NULL) AS known"
        ),
    )
    return union_by_name(
        [
            *results,
            compare_tiles(tiles, candidate_tile_pairs(bounds, passes_size_filter)),
        ]
    )


def _materialise_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Materialise `shingles` and `n_shingles` for the given nodes, using one representative row per node."""
    node_keys = broadcast_if_small(nodes.withColumnRenamed("first_id", "doc_id"))
    node_texts = lookup_join(
        texts, node_keys, ["doc_id", "digest"], "inner", nulls_match=True
    ).dropDuplicates(["node"])
    shingles = map_texts(
        lambda batch: lists(*build_shingle_sets(batch, width)), "array<long>"
    )
    sets = node_texts.select("node", "digest", "weight", shingles.alias("shingles"))
    return materialise_as_table(
        sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    )
