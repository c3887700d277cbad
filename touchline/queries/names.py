"""Entity resolution for clubs, players and nations between the statistics site and the market site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import club_names, nations, resolution_reports
from touchline.plans.player_names import spelling_suggestions
from touchline.plans.resolution import MarketNames
from touchline.plans.stat_lines import filter_valid_lines
from touchline.queries import resolve_output_dir
from touchline.session import run_concurrently, materialise, materialise_all
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import Tables


def club_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each short club name to the market site's full name within its league and season."""
    tables = Tables(spark, data_dir)
    return club_names.resolve_clubs(*_get_stat_and_market_clubs(tables), tables.codes)


def club_match_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the club matches by edit distance, and flag where the two measures disagree."""
    tables = Tables(spark, data_dir)
    stat_clubs, market_clubs = _get_stat_and_market_clubs(tables)
    return club_names.cross_check_clubs(
        club_names.resolve_clubs(stat_clubs, market_clubs, tables.codes), market_clubs
    )


def club_one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match clubs one-to-one, so each market club is assigned to at most one statistics club."""
    tables = Tables(spark, data_dir)
    return club_names.pair_clubs(*_get_stat_and_market_clubs(tables), tables.codes)


def player_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each player to the market site's spelling by name, birth year and nation within the club."""
    tables = Tables(spark, data_dir)
    return MarketNames(tables["market_rows"], tables.codes).players_of(
        _read_valid_lines(tables)
    )


def resolution_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per season how many player names each matching rule resolved, and how much the names changed."""
    return resolution_reports.build_tier_report(player_name_resolution(spark, data_dir))


def resolution_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market names matched by multiple statistics names. Such collisions merge distinct clubs or players."""
    tasks = [
        partial(resolve, spark, data_dir)
        for resolve in (club_name_resolution, player_name_resolution)
    ]
    return resolution_reports.find_name_collisions(*run_concurrently(spark, *tasks))


def approx_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest market spellings for unmatched names, searching the whole season in case the club is wrong."""
    tables = Tables(spark, data_dir)
    return spelling_suggestions(_read_valid_lines(tables), tables["market_rows"])


def nation_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each nation token is standardised, and which are missing from the code list or the market site."""
    tables = Tables(spark, data_dir)
    return nations.compute_code_coverage(
        _read_valid_lines(tables), tables["market_rows"], tables.codes
    )


def nation_fuzzy_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest standard codes for nation tokens and country names that are missing from the code lists.

    The code lists are extended with the accepted suggestions and written to `code_maps`. To apply them, pass that
    table to a job as its `code_maps` input.
    """
    tables = Tables(spark, data_dir)
    suggestions = materialise(
        nations.suggest_codes(tables["stat_rows"], tables["market_rows"], tables.codes)
    )
    code_maps_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/code_maps"
    )
    code_maps_table.replace(nations.extend_code_maps(tables["code_maps"], suggestions))
    return suggestions


def nation_text_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw nationality string to its standard code using the code lists, falling back to fuzzy search."""
    tables = Tables(spark, data_dir)
    return nations.with_standard_codes(tables["nation_texts"], tables.codes)


def _read_valid_lines(tables: Tables) -> DataFrame:
    return filter_valid_lines(tables["stat_rows"], tables.layout)


def _get_stat_and_market_clubs(tables: Tables) -> list[DataFrame]:
    return materialise_all(
        club_names.stat_clubs(_read_valid_lines(tables)),
        club_names.listed_clubs(tables["market_rows"]),
    )
