"""Helpers for splitting a table's history into deliveries (input batches) to backfill incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import utc_year
from touchline.operators.frames import collect_distinct_values


def split_by_year(df: DataFrame, timestamp_col: str) -> list[tuple[int, DataFrame]]:
    """Return a (year, DataFrame) pair for each UTC calendar year, oldest first.

    Empty input produces one empty delivery, so that the job still creates its output.
    """
    return [
        (year, filter_by_year(df, timestamp_col, year))
        for year in get_distinct_years(df, timestamp_col) or [0]
    ]


def get_distinct_years(df: DataFrame, timestamp_col: str) -> list[int]:
    """Return the distinct UTC calendar years in `timestamp_col`."""
    return collect_distinct_values(df, utc_year(timestamp_col))


def filter_by_year(df: DataFrame, timestamp_col: str, year: int) -> DataFrame:
    """Filter to one UTC calendar year, using a range predicate that can be pushed down to the scan."""
    start, end = (
        f"make_timestamp({boundary_year}, 1, 1, 0, 0, 0, 'UTC')"
        for boundary_year in (year, year + 1)
    )
    return df.where(f"{timestamp_col} >= {start} AND {timestamp_col} < {end}")


def split_in_half(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split `df` into older and newer rows at the approximate median timestamp."""
    median = df.agg(F.unix_micros(F.percentile_approx(timestamp_col, 0.5))).first()[0]
    is_older = F.col(timestamp_col) <= F.timestamp_micros(F.lit(median or 0))
    return [df.where(is_older), df.where(~is_older)]
