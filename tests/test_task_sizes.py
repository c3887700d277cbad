"""Tests that the data each task reads, sorts or buffers in Python stays bounded as tables grow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators import cells
from touchline.operators.batches import to_binary_array, normalise_rows
from touchline.operators.frames import get_parallelism, max_group_size
from touchline.operators.sampling import sample_groups
from touchline.operators.tiles import TileGrid
from touchline.plans import backtest
from touchline.plans.features import FeatureSpace
from touchline.plans.price_models import build_training_examples, num_training_tasks
from touchline.sources.pages import parse_club_pages


def measure_max_batch_bytes(session) -> int:
    """Return the size in bytes of the largest Arrow batch sent to Python from a 30 MB partition."""
    wide_df = session.range(3000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000) AS text"
    )
    batch_sizes_df = wide_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return batch_sizes_df.agg(F.max("n")).first()[0]


def test_training_scales_task_size_before_task_count(spark):
    entries_df = spark.range(100_000).selectExpr(
        "id AS entry_id", "'MF' AS pos", "25 AS age", "'North' AS comp"
    )
    examples_df = build_training_examples(
        entries_df.withColumn("market_value", F.col("entry_id") + 1), []
    )
    assert (examples_df.count(), examples_df.rdd.getNumPartitions()) == (100_000, 12)
    assert [
        num_training_tasks(count) for count in (0, 12_000, 2_400_000, 14_000_000)
    ] == [1, 3, 12, 70]


def test_large_group_centroids_are_trained_on_bounded_sample(spark, monkeypatch):
    samples = []

    def record_sample(*args):
        samples.append(sample_groups(*args))
        return samples[-1]

    monkeypatch.setattr(cells, "sample_groups", record_sample)
    points = normalise_rows(np.random.default_rng(0).random((40_000, 3)))
    table = pa.table(
        {
            "id": np.arange(40_000),
            "scope": ["g"] * 40_000,
            "vector": to_binary_array(points),
        }
    )
    centroids = cells.train_centroids(
        spark.createDataFrame(table), ["scope"], "cell", cell_rows=50
    )
    assert samples[0].count() < 26_000 and centroids.frame.count() > 750


def test_feature_space_limits_arrow_batch_size(spark):
    session = spark.newSession()
    FeatureSpace(
        session.range(1).selectExpr(
            "id AS entry_id", "'2020_2021' AS season", "'MF' AS pos", "1D AS gls"
        )
    )
    assert measure_max_batch_bytes(session) < 5_000_000


def test_sampling_does_not_shuffle_whole_groups(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sample_df = sample_groups(
        session.range(9000).selectExpr("id", "nullif(id % 3, 0) AS key"),
        ["key"],
        "id",
        100,
        "test",
    )
    sample_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [
        60 < row["count"] < 140 for row in sample_df.groupBy("key").count().collect()
    ] == [True] * 3


def test_each_task_sorts_only_a_few_blocks(spark):
    df = spark.range(3000 * get_parallelism(spark.range(1))).selectExpr(
        "id", "id div 10 AS key"
    )
    grid = TileGrid(df.toDF("a", "key"), df, ["key"], 100, 100)
    mapped_df = grid.map(
        lambda left_block, right_block: [{"id": right_block["id"]}],
        StructType.fromDDL("id long"),
    )
    assert (
        max_group_size(mapped_df.withColumn("task", F.spark_partition_id()), ["task"])
        < 1000
    )


def test_page_parsing_limits_arrow_batch_size_unless_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20m")
    for session in (default_session, configured_session):
        parse_club_pages(session.range(1).selectExpr("id AS page_id", "'' AS html"))
    assert (
        measure_max_batch_bytes(default_session)
        < 5_000_000
        < measure_max_batch_bytes(configured_session)
    )
