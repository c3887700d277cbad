"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output_dir` processes only the files that arrived since the last run. To run
a stream continuously, use `StreamJob.start` from `touchline.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.backtest import Backtest
from touchline.plans.player_index import PlayerIndex
from touchline.plans.recommend import Recommender
from touchline.plans.resolution import MarketNames
from touchline.queries import resolve_output_dir, player_index, price_model
from touchline.sources.tables import Tables
from touchline.streaming import market, scouting, statistics


def stream_club_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse club pages into squad-list rows as they arrive from the crawler."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return market.build_club_pages_stream(
        tables.stream("club_pages"), tables.codes, output_path
    ).catch_up()


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor club page crawl progress per day and league."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return market.build_crawl_progress_stream(
        tables.stream("club_pages"), output_path
    ).catch_up()


def stream_transfer_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest row per accepted signing, deduplicating across refetched transfer pages."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    job = market.build_transfer_pages_stream(
        tables.stream("transfer_pages"),
        tables["player_seasons"],
        tables.codes,
        output_path,
    )
    return job.catch_up().drop("page_id", "row_no")


def stream_market_last_club(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player's owning club and market value as squad-list rows are appended."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return market.build_last_clubs_stream(
        tables.stream("market_rows"), output_path
    ).catch_up()


def stream_clean_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean statistics lines and resolve their names as they arrive."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    market_names = MarketNames(tables["market_rows"], tables.codes, small_batches=True)
    return statistics.build_stat_lines_stream(
        tables.stream("stat_rows"), tables.layout, market_names, output_path
    ).catch_up()


def stream_player_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player's season totals and per-90 rates as new, late and revised lines arrive."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    job = statistics.build_player_totals_stream(
        tables.stream("stat_rows"), tables.layout, tables.codes, output_path
    )
    return job.catch_up().drop("club_lines")


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Recommend players as scout requests arrive, using the `index` input or an index kept in the output directory."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if not (index := player_index(tables)):
        index = PlayerIndex(spark, f"{output_path}/index")
        index.refresh(tables.searchable_players)
    recommender = Recommender(
        tables["player_seasons"], price_model(tables, model_path), index=index
    )
    return scouting.build_requests_stream(
        tables.stream("scout_requests"), recommender, output_path
    ).catch_up()


def stream_backtest_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score signings as they are recorded, and maintain a running confusion matrix per year."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    backtest = Backtest(tables.searchable_players, price_model(tables, model_path))
    return scouting.build_backtest_stream(
        tables.stream("transfers"), backtest, output_path
    ).catch_up()
