"""Helpers for measuring the shuffles in a DataFrame's executed plan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    size: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return the write metrics of each shuffle in its final physical plan."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        name = node.nodeName()
        if name == "Exchange":
            write_metrics = [
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            ]
            yield ShuffleMetrics(list(node.schema().fieldNames()), *write_metrics)
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


def shuffled_bytes(df: DataFrame) -> int:
    return sum(shuffle.size for shuffle in collect_shuffle_metrics(df))


def count_shuffled_rows_with_column(df: DataFrame, column: str) -> int:
    return sum(
        shuffle.rows
        for shuffle in collect_shuffle_metrics(df)
        if column in shuffle.columns
    )


def session_without_auto_broadcast(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def capture_input_frames(monkeypatch, module, function_name: str) -> list[DataFrame]:
    """Spy on a function in `module` and return a list that captures the first argument of each call."""
    captured_dfs = []
    original = getattr(module, function_name)
    monkeypatch.setattr(
        module,
        function_name,
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    return captured_dfs
