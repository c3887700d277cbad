"""Expressions over the player table, whose rows (entries) each describe one player in one season."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import quoted

DESCRIPTIVE_COLUMNS = (
    "season",
    "player",
    "nation",
    "pos",
    "squad",
    "comp",
    "age",
    "born",
    "market_value",
)
ADDED_COLUMNS = (
    "entry_id",
    "origin",
    "role",
    "features",
    "predicted_value",
    "valuation",
)
ROLES = ("GK", "DF", "MF", "FW")

# A regular starter has played more than this many full matches.
STARTER_MATCH_THRESHOLD = 15


def metric_names(entries: DataFrame) -> list[str]:
    """Return the names of a player table's metric columns, in schema order."""
    return [
        name
        for name in entries.columns
        if name not in DESCRIPTIVE_COLUMNS + ADDED_COLUMNS
    ]


def latest_season(entries: DataFrame) -> str | None:
    """Return the most recent season, which models use as their test set."""
    return entries.agg(F.max("season")).first()[0]


def metric_array(metrics: Iterable[str]) -> Column:
    """Combine the metrics into one array column, leaving missing values unchanged."""
    return F.expr(f"array({', '.join(map(quoted, metrics))})").cast("array<double>")


def fill_missing_sql(metric: str, default: str = "0D") -> str:
    """Return SQL that replaces a missing (null, NaN or infinite) metric value with `default`."""
    return f"if(abs({quoted(metric)}) < double('inf'), {quoted(metric)}, {default})"


def role() -> Column:
    """Return the position group: DFL and DFC both map to DF."""
    return F.substring("pos", 1, 2)


def role_flags() -> list[Column]:
    """One-hot encode the role over `ROLES`. All flags are 0 for any other role."""
    return [role().eqNullSafe(name).cast("int") for name in ROLES]


def is_starter(match_threshold: float = STARTER_MATCH_THRESHOLD) -> Column:
    """Check whether the entry is a regular starter. Spark sorts NaN above infinity, so both are excluded."""
    return (F.col("min_90") > match_threshold) & (F.col("min_90") < float("inf"))
