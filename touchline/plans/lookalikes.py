"""Find lookalikes (highly similar players): count them per starter and cluster them into groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import is_starter
from touchline.functions.scores import RANKING_SCALE
from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_values,
)
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.operators.ranking import top_k_per_group
from touchline.operators.vector_search import (
    SearchSizes,
    find_self_matches,
    products,
    scan_above_threshold,
    thin_copies,
)
from touchline.plans.features import FeatureSpace
from touchline.plans.similarity import SEASON_KEY, find_all_neighbours, as_queries
from touchline.session import materialise, materialise_as_table

LOOKALIKE_SIMILARITY = 0.95
MUTUAL_NEIGHBOURS = 3


def find_lookalike_groups(entries: DataFrame, k: int = MUTUAL_NEIGHBOURS) -> DataFrame:
    """Group entries by the connected components of their mutual `k`-nearest-neighbour graph."""
    edges = materialise_as_table(
        find_all_neighbours(entries, k)
        .selectExpr(
            "season",
            "least(entry_id, neighbour_id) AS a",
            "greatest(entry_id, neighbour_id) AS b",
        )
        .groupBy("season", "a", "b")
        .count()
        .where("count = 2")
        .drop("count")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS entry_id").groupBy("entry_id").count()
    )
    members = connected_components(edges, SEASON_KEY).toDF("entry_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        entries.join(lookup_join(members, sizes, ["group_id"]), "entry_id", "left")
        .join(degrees, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "season",
            "int(nvl(count, 0)) AS links",
            "nvl(group_id, entry_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )


def count_lookalikes(
    entries: DataFrame,
    min_similarity: float = LOOKALIKE_SIMILARITY,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Count each regular starter's lookalikes among the same season's starters, and find the cheapest one.

    Self-matches are counted and subtracted at the end, so that duplicate vectors can be counted in bulk.
    """
    space = FeatureSpace(
        entries, ["min_90", F.expr("if(market_value > 0, market_value, NULL) AS price")]
    )
    rows = space.rows.where(is_starter()).selectExpr(
        "* EXCEPT (min_90)", "0L AS more_copies"
    )
    starters = materialise(space.unit_vectors(rows))
    threshold = min_similarity - 0.5 / RANKING_SCALE

    def count_matches(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[Columns]:
        candidates = candidates.sort_by([("price", "ascending"), ("id", "ascending")])
        duplicate_counts = to_values(candidates["more_copies"])
        for chunk, similarities in products(queries, candidates):
            is_match = similarities >= threshold
            counts = (
                np.count_nonzero(is_match, axis=1)
                + is_match[:, duplicate_counts > 0]
                @ duplicate_counts[duplicate_counts > 0]
            )
            is_match[find_self_matches(chunk, candidates)] = False
            cheapest_indexes = pa.array(
                is_match.argmax(axis=1), mask=~is_match.any(axis=1)
            )
            yield {"entry_id": chunk["query_id"], "alike": counts} | select_columns(
                candidates, ["id", "price"], cheapest_indexes
            )

    schema = build_output_schema(starters, ["id", "price"], "entry_id long, alike long")
    collapse_duplicates = partial(
        thin_copies, on=SEASON_KEY, most=2, thin=_collapse_duplicate_vectors
    )
    counts = (
        scan_above_threshold(
            as_queries(starters),
            starters,
            SEASON_KEY,
            threshold,
            count_matches,
            schema,
            sizes,
            collapse_duplicates,
        )
        .groupBy("entry_id")
        .agg(
            F.expr("sum(alike) - 1 AS others"),
            F.expr(
                "min(struct(price, id)) FILTER (WHERE price IS NOT NULL) AS cheapest"
            ),
        )
    )
    return (
        entries.where(is_starter())
        .join(never_broadcast(counts), "entry_id", "left")
        .selectExpr(
            "entry_id",
            "season",
            "greatest(others, 0) AS lookalikes",
            "cheapest.id AS cheapest_id",
            "cheapest.price AS cheapest_value",
        )
    )


def _collapse_duplicate_vectors(starters: DataFrame) -> DataFrame:
    """Keep the two cheapest starters per season and vector, since no other can be the cheapest lookalike.

    The first records the number of dropped duplicates in `more_copies`.
    """
    dedup_key = [*SEASON_KEY, "vector"]
    dropped_counts = (
        starters.groupBy(dedup_key)
        .agg(F.expr("count(*) - 2 AS surplus"))
        .where("surplus > 0")
    )
    cheapest_two = top_k_per_group(
        starters, dedup_key, [F.asc_nulls_last("price"), "id"], 2
    )
    return (
        lookup_join(cheapest_two, never_broadcast(dropped_counts), dedup_key)
        .withColumn("more_copies", F.expr("if(place = 1, nvl(surplus, 0), 0)"))
        .select(starters.columns)
    )
