"""Player similarity over full seasons, measured as the cosine similarity of feature vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.batches import to_matrix
from touchline.operators.joins import never_broadcast
from touchline.operators.ranking import top_k_per_group
from touchline.operators.vector_search import TopK
from touchline.plans.features import FeatureSpace
from touchline.session import materialise

SEASON_KEY = ["season"]
NUM_NEIGHBOURS = 50


def build_season_vectors(entries: DataFrame) -> DataFrame:
    """Return the unit vector of every entry, computed only once."""
    return FeatureSpace(entries).all_unit_vectors()


def as_queries(vectors: DataFrame) -> DataFrame:
    """Rename `id` to `query_id` so the vectors can be used as search queries."""
    return vectors.withColumnRenamed("id", "query_id")


def find_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the `k` nearest same-season neighbours for a subset of `build_season_vectors`, excluding self-matches."""
    return as_neighbours(TopK(vectors, SEASON_KEY, k).search(as_queries(queries)))


def find_all_neighbours(entries: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find every entry's neighbours as in `find_neighbours`, without storing or shuffling unit vectors."""
    space = FeatureSpace(entries)
    vectors = space.compact_vectors()
    return as_neighbours(
        TopK(vectors, SEASON_KEY, k, unpack=space.unpack).search(as_queries(vectors))
    )


def as_neighbours(search_results: DataFrame) -> DataFrame:
    """Convert search results to the schema of the stored neighbours table."""
    return search_results.selectExpr(
        "query_id AS entry_id", "season", "place", "id AS neighbour_id", "similarity"
    )


def compute_season_changes(entries: DataFrame) -> DataFrame:
    """Compute season-over-season changes in each player's metrics, club and market value."""
    player_key = ["player", "born", "nation"]
    space = FeatureSpace(
        entries, [*player_key, "squad", "market_value"], position_flags=False
    )
    vectors = space.unit_vectors(space.rows.dropna(subset=player_key))
    deduplicated = materialise(
        top_k_per_group(vectors, [*player_key, "season"], ["id"], 1)
    )

    def build_join_side(alias: str, year_index: int) -> DataFrame:
        year_expr = f"get(split(season, '_'), {year_index}) AS summer"
        return deduplicated.selectExpr(
            *player_key,
            year_expr,
            f"struct(id, season, squad, market_value, vector) AS {alias}",
        )

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", to_matrix(left), to_matrix(right)))

    return (
        build_join_side("before", 1)
        .join(never_broadcast(build_join_side("after", 0)), [*player_key, "summer"])
        .withColumn("similarity", cosine("before.vector", "after.vector"))
        .selectExpr(
            "before.id AS entry_id",
            "after.id AS next_id",
            "before.season",
            "player",
            "similarity",
            "before.squad != after.squad AS moved",
            "after.market_value - before.market_value AS value_change",
        )
    )
