"""Per-group top-k, row numbers and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import lookup_join
from touchline.session import materialise


def top_k_per_group(
    df: DataFrame, on: Sequence[Column | str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank as `place`.

    Spark also applies a constant limit of up to 1,000 before the shuffle, so each map task emits
    at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*on).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_row_number(
    df: DataFrame, on: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, on, order_by, F.lit(1), output_col)


def with_running_total(
    df: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value_col` within each group, including the current row.

    Rows are range-partitioned and each partition is summed separately; only the partition totals are combined in
    one task. The partitions are materialised because recomputing them after a failure would change their boundaries.
    """
    partitioned = df.repartitionByRange(*on, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialise(partitioned)
    totals = partitioned.groupBy(*on, "_range").agg(F.sum(value_col).alias("_total"))
    cumulative_total = F.sum("_total").over(Window.partitionBy(*on).orderBy("_range"))
    offsets = totals.select(
        *on, "_range", (cumulative_total - F.col("_total")).alias("_offset")
    )
    window = (
        Window.partitionBy(*on, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned, offsets, [*on, "_range"], nulls_match=True)
        .withColumn(output_col, F.col("_offset") + F.sum(value_col).over(window))
        .drop("_range", "_offset")
    )
