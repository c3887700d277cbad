"""Tests that sweeps shuffle each row at most once and preserve results. Low size limits force sweeps on small groups."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.by_hand.players import rank_neighbours
from tests.comparing import assert_same_rows, collect_rows
from touchline.operators import list_places
from touchline.operators.batches import to_binary_array, normalise_rows
from touchline.operators.sweeps import StatelessProcessor, Sweep
from touchline.operators.vector_search import SearchSizes, TopK
from touchline.plans import lookalikes, similarity
from touchline.sources.tables import Tables

SWEEP_SIZES = SearchSizes(
    candidate_block=10, broadcast_queries=0, sweep_block=600, sweep_from=1
)
MULTI_BLOCK_SWEEP_SIZES = SearchSizes(
    candidate_block=10, broadcast_queries=0, sweep_block=40, sweep_from=1
)


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return clustered unit vectors, with about a third duplicating one vector and a few set to zero."""
    rng = np.random.default_rng(2)
    points = rng.random((6, 40))[rng.integers(6, size=2400)] ** 3 + 0.2 * rng.random(
        (2400, 40)
    )
    points[rng.random(2400) < 1 / 3] = points[0]
    points[[5, 77, 2399]] = 0
    return normalise_rows(points)


@pytest.fixture(scope="module")
def vectors(spark, points):
    table = pa.table(
        {
            "id": np.arange(len(points)),
            "scope": ["g"] * len(points),
            "vector": to_binary_array(points),
        }
    )
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def tables(spark, rough) -> Tables:
    return Tables(spark, rough.folder)


@pytest.fixture(scope="module")
def season(tables):
    """Return the player entries for the season with the most rows."""
    entries_df = tables["player_seasons"]
    return entries_df.where(
        F.col("season") == entries_df.agg(F.mode("season", True)).first()[0]
    )


def test_sweep_processes_each_pair_once_without_replicating_rows(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    streamed_df = session.range(900, numPartitions=3).selectExpr(
        "id", "if(id % 5 > 0, 0, nullif(id % 3, 1)) AS key"
    )
    buffered_df = streamed_df.where("id < 90").toDF("query_id", "key")

    def emit_block_ids(buffered_block, streamed_block):
        yield {
            "a": [buffered_block["query_id"].to_pylist()],
            "b": [streamed_block["id"].to_pylist()],
        }

    sweep = Sweep(buffered_df, streamed_df, ["key"], 30, "query_id")
    block_pairs_df = sweep.map(
        partial(StatelessProcessor, emit_block_ids),
        StructType.fromDDL("a array<long>, b array<long>"),
    )
    expected = (
        buffered_df.alias("h")
        .join(streamed_df.alias("p"), F.expr("h.key <=> p.key"))
        .select("query_id", "id")
        .collect()
    )
    assert Counter(
        (a, b) for row in block_pairs_df.collect() for a in row.a for b in row.b
    ) == Counter(map(tuple, expected))
    block_pairs_df.explain()
    plan = capsys.readouterr().out
    assert (
        sweep.splits_passing
        and "CartesianProduct" in plan
        and "Generate" not in plan
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize(
    ("sizes", "asked"),
    [(SWEEP_SIZES, 700), (MULTI_BLOCK_SWEEP_SIZES, 80)],
    ids=["whole", "in parts"],
)
def test_sweep_returns_exact_top_k(vectors, points, sizes, asked):
    queries_df = vectors.where(F.col("id") < asked).selectExpr(
        "id AS query_id", "scope", "vector", "int(3 + id % 3) AS k"
    )
    actual_df = TopK(vectors, ["scope"], 5, sizes=sizes).search(queries_df)
    similarities = points @ points.T
    expected = [
        {
            "query_id": query_id,
            "id": neighbour_id,
            "place": rank,
            "similarity": float(similarities[query_id, neighbour_id]),
        }
        for query_id in range(asked)
        for rank, neighbour_id in enumerate(
            rank_neighbours(similarities, query_id)[: 3 + query_id % 3], 1
        )
    ]
    assert_same_rows(
        actual_df.select("query_id", "id", "place", "similarity"), expected
    )


def test_sweep_preserves_lookalike_counts(season):
    expected = collect_rows(lookalikes.count_lookalikes(season))
    assert max(row["lookalikes"] for row in expected) > 2
    assert_same_rows(
        lookalikes.count_lookalikes(season, sizes=MULTI_BLOCK_SWEEP_SIZES), expected
    )


def test_sweep_preserves_lookalike_groups(season, monkeypatch):
    expected = collect_rows(lookalikes.find_lookalike_groups(season))
    monkeypatch.setattr(
        similarity, "TopK", partial(TopK, sizes=MULTI_BLOCK_SWEEP_SIZES)
    )
    assert_same_rows(lookalikes.find_lookalike_groups(season), expected)


@pytest.mark.parametrize(
    "broadcast_rows", [10_000, 0], ids=["pairs broadcast", "pairs shuffled"]
)
def test_sweep_pair_ranks_match_sorted_neighbour_positions(
    spark, vectors, points, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(list_places, "BROADCAST_ROWS", broadcast_rows)
    similarities = points @ points.T
    ranked_pairs = [
        (query_id, neighbour_id, rank)
        for query_id in range(8)
        for rank, neighbour_id in enumerate(rank_neighbours(similarities, query_id), 1)
    ]
    sampled_pairs = [
        (query_id, neighbour_id, float(similarities[query_id, neighbour_id]))
        for query_id, neighbour_id, _ in ranked_pairs[::50]
    ]
    pairs_df = spark.createDataFrame(sampled_pairs, ["query_id", "id", "similarity"])
    assert sorted(
        list_places.compute_pair_ranks(
            pairs_df, vectors, ["scope"], sizes=SWEEP_SIZES
        ).collect()
    ) == sorted(ranked_pairs[::50])
