"""Streaming jobs for the market site's club pages, transfer pages and squad lists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import ensure_parallelism
from touchline.plans import crawl
from touchline.plans.market import MARKET_PLAYER, last_clubs
from touchline.plans.transfers import KnownPlayers
from touchline.session import run_concurrently, materialise
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.lookups import CodeLists
from touchline.sources.pages import (
    parse_club_pages,
    read_club_pages,
    read_transfer_pages,
)
from touchline.streaming.job import StreamJob

SIGNING_KEY = ["transfer_year", "squad_in", "player_in", "nation_in", "squad_out"]
SIGNING_VALUE_COLUMNS = ["pos_in", "market_value", "fee"]


def build_club_pages_stream(
    pages: DataFrame, codes: CodeLists, output_dir: str
) -> StreamJob:
    """Append rows from deduplicated pages to `live_market_rows`, and page errors to its quarantine table."""
    spark = pages.sparkSession
    table = DeliveryTable(spark, f"{output_dir}/live_market_rows", ["season"])
    quarantine = DeliveryTable(spark, f"{output_dir}/live_market_rows_quarantine")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        market_df = crawl.market_rows(batch_df, codes).select(
            *crawl.MARKET_ROW_COLUMNS, "fetched_at"
        )
        errors_df = crawl.find_club_page_errors(batch_df)
        run_concurrently(
            spark,
            partial(table.append, market_df, batch_label),
            partial(quarantine.append, errors_df, batch_label),
        )

    return StreamJob(read_club_pages(ensure_parallelism(pages)), process_batch, table)


def build_crawl_progress_stream(pages: DataFrame, output_dir: str) -> StreamJob:
    """Upsert daily crawl metrics into `crawl_progress`. A late-arriving page updates the day it belongs to."""
    table = KeyedTable(
        pages.sparkSession,
        f"{output_dir}/crawl_progress",
        crawl.CRAWL_DAY_KEY,
        ["season"],
    )
    daily_progress_df = crawl.aggregate_daily_progress(
        parse_club_pages(ensure_parallelism(pages))
    )
    return StreamJob(daily_progress_df, table.upsert, table, "update")


def build_last_clubs_stream(market_rows: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each player's owning club and market value into `last_clubs`."""
    table = KeyedTable(
        market_rows.sparkSession, f"{output_dir}/last_clubs", MARKET_PLAYER, ["season"]
    )
    latest_df = last_clubs(market_rows)
    return StreamJob(latest_df, table.upsert, table, "update")


def build_transfer_pages_stream(
    pages: DataFrame, entries: DataFrame, codes: CodeLists, output_dir: str
) -> StreamJob:
    """Upsert one row per valid signing into `signings`, using the values from its latest record.

    The table also stores that record's `page_id` and `row_no` as tie-breakers for equal timestamps.
    """
    table = KeyedTable(
        pages.sparkSession, f"{output_dir}/signings", SIGNING_KEY, ["transfer_year"]
    )
    known_players = KnownPlayers(entries, codes)

    def merge_signings(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _get_latest_signings(
            stored_df.unionByName(updates_df), sightings="sum(sightings)"
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_df = crawl.validate_arrivals(batch_df, known_players, codes).where(
            "reason IS NULL"
        )
        records_df = valid_df.selectExpr(
            "*", "fetched_at AS first_seen", "fetched_at AS last_seen"
        )
        signings_df = materialise(
            _get_latest_signings(records_df, sightings="count(DISTINCT page_id)")
        )
        table.upsert(signings_df, batch_label, merge_signings)

    return StreamJob(
        read_transfer_pages(ensure_parallelism(pages)), process_batch, table
    )


def _get_latest_signings(records_df: DataFrame, sightings: str) -> DataFrame:
    latest_record = F.max(
        F.struct("last_seen", "page_id", "row_no", *SIGNING_VALUE_COLUMNS)
    )
    return (
        records_df.groupBy(SIGNING_KEY)
        .agg(
            latest_record.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.expr(sightings).alias("sightings"),
        )
        .select(*SIGNING_KEY, "latest.*", "first_seen", "sightings")
        .select(
            *SIGNING_KEY,
            *SIGNING_VALUE_COLUMNS,
            "first_seen",
            "last_seen",
            "sightings",
            "page_id",
            "row_no",
        )
    )
