"""Repeatable samples, for training index centres and for the estimates that ask for one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small, lookup_join

HASH_RANGE = 2**53


def uniform_hash(key: str, purpose: str) -> Column:
    """A number in [0, 1) that looks random but depends only on the row's `key` and the `purpose`."""
    return F.pmod(F.xxhash64(F.lit(purpose), key), F.lit(HASH_RANGE)) / HASH_RANGE


def sample_groups(
    frame: DataFrame, on: Sequence[str], key: str, size: int | Column, purpose: str
) -> DataFrame:
    """About `size` rows of each group, or all of a smaller one, with the group's size as `group_rows`.

    `size` may itself depend on `group_rows`. Unless there are very many groups, rows are drawn where they are.
    """
    sizes = broadcast_if_small(frame.groupBy(*on).agg(F.count("*").alias("group_rows")))
    # A filter that lets nulls pass keeps the join an outer one, in which `frame` is never broadcast.
    is_drawn = F.coalesce(
        uniform_hash(key, purpose) * F.col("group_rows") < size, F.lit(True)
    )
    return lookup_join(frame, sizes, on, nulls_match=True).where(is_drawn)
