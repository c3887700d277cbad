"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SMALL_TABLE_ROWS = 100_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a table that is expected to be small, such as a code list. Raise ValueError if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return rows


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as season or year."""
    values = df.select(column).dropna().distinct()
    return sorted(
        value
        for (value,) in collect_small(values, f"the list of {values.columns[0]} values")
    )


def max_group_size(df: DataFrame, on: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 for empty input."""
    return df.groupBy(*on).count().agg(F.max("count")).first()[0] or 0


def get_parallelism(df: DataFrame) -> int:
    """Return Spark's default parallelism, used as the number of tasks that can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def splits_per_core(scan: DataFrame) -> float:
    """Return partitions per core; below 1, cores are idle. Use on scans only, as this executes any shuffle in the plan."""
    return scan.rdd.getNumPartitions() / get_parallelism(scan)


def ensure_parallelism(scan: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition an input with fewer partitions than cores, ahead of expensive per-row work.

    Tables with enough partitions are not shuffled. Streams always are, as a micro-batch is usually only a few files.
    Passing `partition_cols` avoids the sort Spark needs to make round-robin partitioning deterministic.
    """
    return (
        scan.repartition(get_parallelism(scan), *partition_cols)
        if scan.isStreaming or splits_per_core(scan) < 1
        else scan
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, aligning columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a temporary column's `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
