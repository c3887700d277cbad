"""Jobs that parse the market site's crawled pages into squad lists and signings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import ensure_parallelism
from touchline.plans import crawl
from touchline.plans.page_loading import CurrentSquads, load_market_rows, load_signings
from touchline.queries import resolve_output_dir
from touchline.session import materialise
from touchline.sources.deliveries import split_in_half
from touchline.sources.pages import (
    read_club_pages,
    read_league_pages,
    read_transfer_pages,
)
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import Tables


def league_club_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract club links from league pages, and write the unfetched ones per season and league to `links_to_fetch`."""
    tables = Tables(spark, data_dir)
    links = materialise(
        crawl.build_club_links(
            read_league_pages(ensure_parallelism(tables["league_pages"])),
            tables["club_pages"],
        )
    )
    to_fetch = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/links_to_fetch", ["season"]
    )
    to_fetch.replace(
        links.where("NOT is_stored")
        .drop("is_stored")
        .sortWithinPartitions("season", "comp")
    )
    return links.select(
        "season", "comp", "club_url", "times_listed", "first_seen", "is_stored"
    )


def market_rows_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    leagues: list[str] | None = None,
    seasons: list[str] | None = None,
) -> DataFrame:
    """Parse club pages into typed squad-list rows and append them to the market table."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    market_rows = load_market_rows(
        ensure_parallelism(tables["club_pages"]),
        tables.codes,
        output_path,
        leagues,
        seasons,
    )
    return market_rows.select(*crawl.MARKET_ROW_COLUMNS)


def transfer_rows_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Parse transfer pages into signings and append those whose buyer and player are known."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    signings = load_signings(
        ensure_parallelism(tables["transfer_pages"]),
        tables["player_seasons"],
        tables.codes,
        output_path,
        years,
    )
    return signings.select(*crawl.SIGNING_COLUMNS)


def club_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the club pages and player rows that fail to parse and need to be refetched or repaired."""
    return crawl.find_club_page_errors(
        read_club_pages(ensure_parallelism(Tables(spark, data_dir)["club_pages"]))
    )


def transfer_page_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every arrival on the transfer pages, including unparseable ones, with the raw fee text."""
    tables = Tables(spark, data_dir)
    pages = read_transfer_pages(ensure_parallelism(tables["transfer_pages"]))
    return crawl.extract_arrivals(pages, tables.codes).drop("url", "fetched_at", "comp")


def market_refetch_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert club pages into `current_squads` in two batches, oldest first, keeping each club's latest squad list."""
    tables = Tables(spark, data_dir)
    squads = CurrentSquads(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_squads", tables.codes
    )
    for batch in split_in_half(tables["club_pages"], "fetched_at"):
        squads.merge(ensure_parallelism(batch))
    return squads.read()
