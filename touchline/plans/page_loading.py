"""Jobs that incrementally load stored pages into the market and transfer tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.frames import union_by_name
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.plans import crawl
from touchline.plans.transfers import KnownPlayers
from touchline.session import run_concurrently, materialise
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.lookups import CodeLists
from touchline.sources.pages import read_club_pages, read_transfer_pages


def load_market_rows(
    pages: DataFrame,
    codes: CodeLists,
    output_dir: str,
    leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Append the rows from new club pages to the `market_rows` table, and return that table.

    It has every column of the input table of the same name, so downstream jobs can use it as a drop-in replacement.
    """
    loader = _IncrementalPageLoader(
        pages.sparkSession, output_dir, "market_rows", "season"
    )
    parsed = materialise(
        read_club_pages(
            loader.new_pages(_filter_pages(pages, comp=leagues, season=seasons))
        )
    )
    metadata_cols = crawl.row_id().alias("market_id"), F.expr(
        "fetched_at AS scraped_at"
    )
    rows = crawl.market_rows(parsed, codes).select(
        *crawl.MARKET_ROW_COLUMNS, *metadata_cols
    )
    return loader.record(parsed, rows, crawl.find_club_page_errors(parsed))


def load_signings(
    pages: DataFrame,
    entries: DataFrame,
    codes: CodeLists,
    output_dir: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Append the signings from new transfer pages to the `transfers` table, and return that table.

    Only signings whose buyer and player are known from the previous season are kept. The table has every column of
    the input table of the same name, plus the page's `comp`.
    """
    loader = _IncrementalPageLoader(
        pages.sparkSession, output_dir, "transfers", "transfer_year"
    )
    parsed, known_players = run_concurrently(
        pages.sparkSession,
        lambda: materialise(
            read_transfer_pages(
                loader.new_pages(_filter_pages(pages, transfer_year=years))
            )
        ),
        lambda: KnownPlayers(entries, codes),
    )
    validated = materialise(crawl.validate_arrivals(parsed, known_players, codes))
    page_errors = crawl.find_transfer_page_errors(parsed)
    rejected = validated.where("reason IS NOT NULL").select(page_errors.columns)
    metadata_cols = crawl.row_id().alias("transfer_id"), F.expr(
        "fetched_at AS scraped_at"
    )
    signings = validated.where("reason IS NULL").select(
        *crawl.SIGNING_COLUMNS, "comp", *metadata_cols
    )
    return loader.record(parsed, signings, page_errors.unionByName(rejected))


def _filter_pages(pages: DataFrame, **filters: Sequence | None) -> DataFrame:
    for column, values in filters.items():
        if values is not None:
            pages = pages.where(F.col(column).isin(list(values)))
    return pages


class _IncrementalPageLoader:
    """Loads pages idempotently into a target table and its `quarantine`, tracking progress in `loaded_pages`.

    `loaded_pages` is written last. If a run is interrupted before then, the next run parses the pages again, and
    appends to each table only the pages that it does not already contain.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, partition_col: str
    ):
        self._spark = spark
        self._rows = DeliveryTable(spark, f"{output_dir}/{name}", [partition_col])
        self._quarantine = DeliveryTable(spark, f"{output_dir}/{name}_quarantine")
        self._loaded = DeliveryTable(spark, f"{output_dir}/{name}_loaded_pages")

    def new_pages(self, pages: DataFrame) -> DataFrame:
        """Return the pages not yet loaded. IDs are compared first to avoid shuffling the HTML of loaded pages."""
        if not self._loaded.exists:
            return pages
        new_ids = self._absent_from(self._loaded, pages.select("page_id").distinct())
        return pages.join(broadcast_if_small(new_ids), "page_id", "semi")

    def record(self, pages: DataFrame, rows: DataFrame, errors: DataFrame) -> DataFrame:
        run_concurrently(
            self._spark,
            partial(self._add, self._rows, rows),
            partial(self._add, self._quarantine, errors),
        )
        self._loaded.append(pages.select("page_id"))
        return self._rows.read()

    def _add(self, table: DeliveryTable, rows: DataFrame) -> None:
        table.append(self._absent_from(table, rows))

    @staticmethod
    def _absent_from(table: DeliveryTable, rows: DataFrame) -> DataFrame:
        if not table.exists:
            return rows
        return lookup_join(
            rows, table.read().select("page_id").distinct(), ["page_id"], "anti"
        )


class CurrentSquads:
    """The rows from each club URL's latest usable fetch, bucketed by URL and then partitioned by season."""

    def __init__(
        self, spark: SparkSession, path: str, codes: CodeLists, buckets: int = 0
    ):
        self._codes = codes
        self.table = KeyedTable(spark, path, ["url"], ["season"], buckets)

    def merge(self, pages: DataFrame) -> None:
        """Upsert a batch of pages, rewriting only the buckets that contain its URLs.

        A failed or empty fetch has no rows, so it never overwrites existing data. The result does not depend on
        batch order, and a stored page takes precedence over an incoming duplicate.
        """
        updates = materialise(
            _get_latest_fetches(crawl.market_rows(read_club_pages(pages), self._codes))
        )
        self.table.upsert(updates, combine=_get_latest_fetches)

    def read(self) -> DataFrame:
        return self.table.read()


def _get_latest_fetches(*sources: DataFrame) -> DataFrame:
    """Return the rows of each URL's latest page. If several sources contain that page, use the first source."""
    rows = union_by_name(
        source.withColumn("source", F.lit(index))
        for index, source in enumerate(sources)
    )
    recency_window = Window.partitionBy("url").orderBy(
        F.desc("fetched_at"), F.desc("page_id"), "source"
    )
    return (
        rows.withColumn("age_rank", F.rank().over(recency_window))
        .where("age_rank = 1")
        .drop("age_rank", "source")
    )
