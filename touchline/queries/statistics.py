"""Validate, clean and store the raw statistics, and build seasons from them.

When rerun with the same `output_dir`, season build jobs rebuild only the seasons whose inputs have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import player_table, stat_quality, totals
from touchline.plans.market import last_clubs
from touchline.plans.resolution import MarketNames
from touchline.plans.season_builds import (
    BuildSettings,
    SeasonBuilds,
    SeasonDeliveries,
    SeasonInputs,
)
from touchline.plans.stat_lines import get_rejected_lines, filter_valid_lines
from touchline.plans.stat_loading import SeasonStore, clean_stats
from touchline.queries import resolve_output_dir
from touchline.queries.names import nation_fuzzy_search
from touchline.sources.deliveries import (
    split_by_year,
    filter_by_year,
    get_distinct_years,
)
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import Inputs, Tables


def stat_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines in full to `quarantine` and return their identifiers and rejection reasons."""
    tables = Tables(spark, data_dir)
    quarantine = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/quarantine", ["season"]
    )
    quarantine.replace(get_rejected_lines(tables["stat_rows"], tables.layout))
    return quarantine.read().select(
        "stat_id", "season", "kind", "player", "reason", "cells_found", "cells_expected"
    )


def stat_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every metric column per season to detect invalid values and misaligned columns before a build."""
    tables = Tables(spark, data_dir)
    return stat_quality.profile_metrics(_read_valid_lines(tables), tables.layout)


def shared_metric_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose shared metrics conflict across files, which would double-count them in a build."""
    tables = Tables(spark, data_dir)
    return stat_quality.find_metric_conflicts(_read_valid_lines(tables), tables.layout)


def stat_kind_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who are missing or duplicated in some of a season's files."""
    tables = Tables(spark, data_dir)
    return stat_quality.find_kind_gaps(_read_valid_lines(tables), tables.layout)


def league_team_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league's club names from both source sites to detect incomplete scrapes."""
    tables = Tables(spark, data_dir)
    return stat_quality.build_team_lists(
        _read_valid_lines(tables), tables["market_rows"]
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per league, per season and overall."""
    return stat_quality.estimate_distinct_players(
        _read_valid_lines(Tables(spark, data_dir))
    )


def multi_club_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players who appeared for several clubs in one season."""
    tables = Tables(spark, data_dir)
    return totals.players_at_several_clubs(
        tables["stat_rows"], tables.layout, tables.codes
    )


def goalkeeper_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goalkeeper statistics to one row per goalkeeper and season, recomputing rates."""
    tables = Tables(spark, data_dir)
    return totals.keeper_totals(tables["stat_rows"], tables.layout, tables.codes)


def season_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lines as one delivery per load year, rebuilding only the seasons affected by each."""
    tables = Tables(spark, data_dir)
    store = SeasonStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/seasons", tables.layout
    )
    for year, delivery_df in split_by_year(tables["stat_rows"], "loaded_at"):
        store.apply(delivery_df, year)
    return store.summary()


def clean_stats_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_nations: bool = False,
) -> DataFrame:
    """Standardise codes in every line and normalise club and player names to the market site's spelling.

    With `search_nations`, nations missing from every code map use the match accepted by `nation_fuzzy_search`.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if search_nations:
        nation_fuzzy_search(spark, data_dir, output_path)
        tables = Tables(spark, Inputs(data_dir, code_maps=f"{output_path}/code_maps"))
    return clean_stats(
        tables["stat_rows"], tables.layout, _load_market_names(tables), output_path
    )


def wide_stats_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    natural_join: bool = True,
) -> DataFrame:
    """Join the cleaned statistics of each kind into `wide_stats`, a wide table of all metrics by player and club."""
    return _refresh_changed_seasons(
        Tables(spark, data_dir),
        natural_join,
        SeasonInputs.wide,
        output_dir,
        "wide_stats",
    )


def season_rollup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    natural_join: bool = True,
) -> DataFrame:
    """Aggregate the joined statistics into `season_totals`, with one row per player and season."""
    return _refresh_changed_seasons(
        Tables(spark, data_dir),
        natural_join,
        SeasonInputs.totals,
        output_dir,
        "season_totals",
    )


def player_season_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    natural_join: bool = True,
) -> DataFrame:
    """Build `built_seasons`, the recommender's player table, from raw statistics and squad lists."""
    return _refresh_changed_seasons(
        Tables(spark, data_dir),
        natural_join,
        SeasonInputs.entries,
        output_dir,
        "built_seasons",
    )


def player_season_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    natural_join: bool = True,
) -> DataFrame:
    """Merge newly built seasons into the `players` table alongside closed seasons, and return a league summary."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    player_table.open_player_table(tables["player_seasons"], output_path)
    inputs = SeasonInputs.of(tables, natural_join)
    builds = SeasonBuilds(spark, output_path)
    builds.publish(inputs, inputs.sources())
    return player_table.league_summary(builds.players.read())


def season_delivery_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest statistics and squad lists as one delivery per year, and report the stored seasons after each."""
    tables = Tables(spark, data_dir)
    deliveries = SeasonDeliveries(
        spark, resolve_output_dir(spark, output_dir), BuildSettings.of(tables)
    )
    sources = (tables["stat_rows"], "loaded_at"), (tables["market_rows"], "scraped_at")
    for year in sorted(
        {
            year
            for df, timestamp_col in sources
            for year in get_distinct_years(df, timestamp_col)
        }
    ) or [0]:
        deliveries.apply(
            str(year),
            *(filter_by_year(df, timestamp_col, year) for df, timestamp_col in sources),
        )
    history_df = deliveries.history()
    return history_df.selectExpr(
        "try_cast(delivery_name AS int) AS delivery_year", "* EXCEPT (delivery_name)"
    )


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "first",
) -> DataFrame:
    """Ingest statistics, squad lists or both from `data_dir` as one named delivery, and rebuild affected seasons."""
    tables = Tables(spark, data_dir)
    deliveries = SeasonDeliveries(
        spark, resolve_output_dir(spark, output_dir), BuildSettings.of(tables)
    )
    deliveries.apply(
        name,
        *(
            tables[table] if table in tables else None
            for table in ("stat_rows", "market_rows")
        ),
    )
    return deliveries.history()


def market_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure player match coverage between the aggregated statistics and the market data, per season."""
    tables = Tables(spark, data_dir)
    identities = _load_market_names(tables).identities_of(_read_valid_lines(tables))
    return player_table.match_audit(identities, last_clubs(tables["market_rows"]))


def _read_valid_lines(tables: Tables) -> DataFrame:
    return filter_valid_lines(tables["stat_rows"], tables.layout)


def _load_market_names(tables: Tables) -> MarketNames:
    return MarketNames(tables["market_rows"], tables.codes)


def _refresh_changed_seasons(
    tables: Tables,
    natural_join: bool,
    build: Callable[[SeasonInputs], DataFrame],
    output_dir: str | None,
    name: str,
) -> DataFrame:
    """Overwrite the season partitions whose inputs have changed, and return the table.

    Change tracking is skipped without `output_dir`, since a new temporary directory is not reused by later runs.
    """
    inputs = SeasonInputs.of(tables, natural_join)
    output_path = resolve_output_dir(tables.spark, output_dir)
    table = StoredTable(tables.spark, f"{output_path}/{name}", ["season"])

    def write_seasons(seasons: list[str]) -> None:
        table.replace_partitions(build(inputs.only(seasons)), covering=seasons)

    if output_dir:
        SeasonBuilds(tables.spark, output_path).stage(
            name, inputs.sources(), write_seasons
        )
    if not table.exists:
        table.replace_partitions(build(inputs))
    return table.read()
