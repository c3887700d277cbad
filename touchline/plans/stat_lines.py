"""Validate raw stat lines and standardise the columns that identify a player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.fields import integer, league, nation_token, player_name
from touchline.sources.lookups import CodeLists, StatLayout

# Columns that identify one player at one club across a season's files.
IDENTITY_COLUMNS = ("season", "player", "nation", "pos", "squad", "comp", "age", "born")

# Columns that identify a player across clubs within a season.
PLAYER_SEASON_KEY = ("season", "player", "nation", "age")

STANDARD_KIND = "StandardStats"
KEEPER_KIND = "Goalkeeping"

# Goalkeeping files count only time spent in goal, so playing time is taken from the other files instead.
KEEPER_PLAYING_TIME_METRICS = ("mp", "starts", "mins", "min_90")


def rejection_reason(layout: StatLayout) -> Column:
    """Return the reason a line fails validation, or null if it is valid. Malformed cell values are not rejected."""
    width = layout.width()
    return (
        F.when(width.isNull(), "unknown_kind")
        .when(~F.array_size("cells").eqNullSafe(width), "wrong_width")
        .when(F.isnull("player"), "no_player")
        .when(F.isnull("squad"), "no_squad")
        .when(F.expr("comp IS NULL OR NOT contains(comp, ' ')"), "bad_comp")
    )


def filter_valid_lines(stat_rows: DataFrame, layout: StatLayout) -> DataFrame:
    """Keep lines with no `rejection_reason`, using filters that allow predicate pushdown."""
    has_required_fields = F.expr(
        "player IS NOT NULL AND squad IS NOT NULL AND contains(comp, ' ')"
    )
    return stat_rows.where(
        has_required_fields & (F.array_size("cells") == layout.width())
    )


def get_rejected_lines(stat_rows: DataFrame, layout: StatLayout) -> DataFrame:
    """Return invalid lines with all their columns, plus the `reason` and the actual and expected cell counts."""
    diagnostic_columns = {
        "reason": rejection_reason(layout),
        "cells_found": F.array_size("cells"),
        "cells_expected": layout.width(),
    }
    return stat_rows.withColumns(diagnostic_columns).where("reason IS NOT NULL")


def with_joined_cells(lines: DataFrame) -> DataFrame:
    """Serialise `cells` to a tab-delimited `cell_text`, which is much smaller than the array in shuffles and sorts.

    Arrays that would not round-trip, because a cell is null or contains a tab, are left in `cells`.
    """
    is_lossless = F.expr(
        r"octet_length(cell_text) - octet_length(replace(cell_text, '\t')) = array_size(cells) - 1"
    )
    serialised = lines.withColumn(
        "cell_text", F.array_join("cells", "\t", "\t")
    ).withColumn("_is_faithful", is_lossless)
    column_exprs = {
        "cell_text": "if(_is_faithful, cell_text, NULL)",
        "cells": "if(_is_faithful, NULL, cells)",
    }
    return serialised.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).drop("_is_faithful")


def with_split_cells(lines: DataFrame) -> DataFrame:
    """Reverse `with_joined_cells`. Input without a `cell_text` column is returned unchanged."""
    if "cell_text" not in lines.columns:
        return lines
    return lines.withColumn(
        "cells", F.coalesce(F.split("cell_text", "\t"), "cells")
    ).drop("cell_text")


def standardise_lines(lines: DataFrame, codes: CodeLists) -> DataFrame:
    """Clean the player name and standardise the nation, position and league of valid lines."""
    return lines.withColumns(
        {
            "player": player_name("player"),
            "nation": codes.mapped("nation_code", nation_token("nation")),
            "pos": codes.mapped("stat_pos", "pos"),
            "comp": league("comp"),
        }
    )


def get_player_lines(
    stat_rows: DataFrame, layout: StatLayout, codes: CodeLists, kind: str
) -> DataFrame:
    """Return the standardised lines of one `kind` that have a usable `PLAYER_SEASON_KEY`, with age as an integer."""
    lines = standardise_lines(
        filter_valid_lines(stat_rows.where(F.col("kind") == kind), layout), codes
    )
    return lines.withColumn("age", integer(F.col("age"))).where(
        "nation IS NOT NULL AND age IS NOT NULL"
    )


def get_joined_metrics(layout: StatLayout) -> dict[str, list[str]]:
    """Return the metrics that each kind contributes when a season's files are joined."""
    excluded_metrics = {KEEPER_KIND: KEEPER_PLAYING_TIME_METRICS}
    return {
        kind: [
            metric
            for metric in layout.metrics_of[kind]
            if metric not in excluded_metrics.get(kind, ())
        ]
        for kind in layout.kinds
    }


def get_shared_metrics(layout: StatLayout) -> list[str]:
    """Return the metrics contributed by more than one kind, whose values should match across files."""
    joined_metrics = [
        metric for metrics in get_joined_metrics(layout).values() for metric in metrics
    ]
    return [metric for metric in layout.metrics() if joined_metrics.count(metric) > 1]
