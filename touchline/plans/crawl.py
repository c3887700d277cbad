"""Extract typed rows from the market site's pages. All functions take the output of `touchline.sources.pages`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import utc_day_start
from touchline.functions.fields import (
    birth_age,
    birth_year,
    euros,
    is_last_club,
    is_malformed_money,
)
from touchline.operators.joins import lookup_join
from touchline.plans.transfers import KnownPlayers
from touchline.sources.lookups import CodeLists

MARKET_ROW_COLUMNS = (
    *("page_id", "row_no", "season", "comp", "squad", "shirt", "player"),
    *("pos", "age", "born", "nation", "market_value", "last_club"),
)
SIGNING_COLUMNS = (
    *("page_id", "row_no", "transfer_year", "squad_in", "player_in"),
    *("nation_in", "pos_in", "market_value", "squad_out", "fee"),
)
CRAWL_DAY_KEY = ["day_start", "season", "comp"]

# Text lines expected in a player row: shirt number, name, position and birth date.
PLAYER_LINES = 4

IDS_PER_PAGE = 1_000_000


def row_id() -> Column:
    """Build a tie-breaking ID ordered by page and row number. Null if either is too large to encode."""
    return F.expr(
        f"if(row_no < {IDS_PER_PAGE}, try_add(try_multiply(page_id, {IDS_PER_PAGE}), row_no), NULL)"
    )


def build_club_links(
    league_pages: DataFrame, stored_club_pages: DataFrame
) -> DataFrame:
    """Return the club links per league and season, flagging those that have a stored page."""
    base_url = F.regexp_extract("url", r"\A[^/]*//[^/?#]*", 0)
    club_url = F.when(
        F.col("href").startswith("/"), F.concat(base_url, "href")
    ).otherwise(F.col("href"))
    links = (
        league_pages.select("*", F.explode("links").alias("href"))
        .groupBy("season", "comp", club_url.alias("club_url"))
        .agg(
            F.count_distinct("page_id").alias("times_listed"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    stored_urls = stored_club_pages.where("html IS NOT NULL").selectExpr(
        "url AS club_url", "true AS is_stored"
    )
    return lookup_join(links, stored_urls.distinct(), ["club_url"]).fillna(
        False, ["is_stored"]
    )


def market_rows(club_pages: DataFrame, codes: CodeLists) -> DataFrame:
    """Parse valid player rows into market rows, with their page's `url` and `fetched_at`."""
    shirt, player, position, birth = (
        F.get("lines", index) for index in range(PLAYER_LINES)
    )
    fields = {
        "shirt": shirt,
        "player": player,
        "pos": codes.mapped("fine_pos", position),
        "age": birth_age(birth),
        "born": birth_year(birth),
        "nation": codes.mapped("nation_name", "flag"),
        "market_value": euros(F.col("value")),
        "last_club": is_last_club(F.col("note")),
    }
    valid_rows = _explode_player_rows(club_pages).where("reason IS NULL")
    return valid_rows.withColumns(fields).select(
        "url", "fetched_at", *MARKET_ROW_COLUMNS
    )


def find_club_page_errors(club_pages: DataFrame) -> DataFrame:
    """Return rejected player rows and unparseable pages (as row 0), each with its `reason`."""
    return (
        _explode_player_rows(club_pages)
        .where("reason IS NOT NULL")
        .selectExpr(
            "page_id", "row_no", "url", "reason", "array_size(lines) AS line_count"
        )
    )


def _explode_player_rows(club_pages: DataFrame) -> DataFrame:
    reason = (
        F.when(~F.col("has_html"), "no_html")
        .when(F.isnull("squad"), "no_list")
        .when(F.size("lines") < PLAYER_LINES, "short_row")
        .when(F.isnull("value"), "no_value_cell")
        .when(is_malformed_money(F.col("value")), "bad_money")
        .when(F.isnull("flag"), "no_flag")
    )
    return (
        club_pages.where("players IS NULL OR size(players) > 0")
        .selectExpr("* EXCEPT (players)", "posexplode_outer(players) AS (place, row)")
        .selectExpr("*", "nvl(place + 1, 0) AS row_no", "row.*")
        .withColumn("reason", reason)
    )


def aggregate_daily_progress(club_pages: DataFrame) -> DataFrame:
    """Count pages, distinct URLs, failures and player rows per UTC day, season and league.

    Streaming queries do not support distinct aggregations. Instead, each page, including duplicates, is unpivoted
    into one row for its ID and one for its URL, and these rows are deduplicated before counting.
    """
    pages = club_pages.withColumn("day_start", utc_day_start("fetched_at"))
    unpivoted = pages.selectExpr(
        *CRAWL_DAY_KEY,
        "stack(2, page_id, NULL, NULL, url) AS (page_id, url)",
        "array_size(players) AS rows",
    )
    return (
        unpivoted.dropDuplicates([*CRAWL_DAY_KEY, "page_id", "url"])
        .groupBy(CRAWL_DAY_KEY)
        .agg(
            F.count("page_id").alias("fetches"),
            F.count("url").alias("urls"),
            F.expr("count_if(page_id IS NOT NULL AND rows IS NULL) AS failed"),
            F.expr("sum(if(page_id IS NOT NULL, nvl(rows, 0), 0)) AS player_rows"),
        )
    )


def extract_arrivals(transfer_pages: DataFrame, codes: CodeLists) -> DataFrame:
    """Return every arrival row with its `outcome`. Parsed fields are null unless the outcome is `ok`."""
    value, fee = F.col("row.value"), F.col("row.fee")
    is_complete = F.expr(
        "concat(row.name, row.flag, row.position, row.value, row.seller, row.fee) IS NOT NULL"
    )
    outcome = (
        F.when(~is_complete, "incomplete")
        .when(is_malformed_money(value) | is_malformed_money(fee), "bad_money")
        .otherwise("ok")
    )
    fields = {
        "player_in": F.col("row.name"),
        "nation_in": codes.mapped("nation_name", "row.flag"),
        "pos_in": codes.mapped("coarse_pos", "row.position"),
        "market_value": euros(value),
        "squad_out": F.col("row.seller"),
        "fee": euros(fee),
        "fee_text": fee,
    }
    is_ok = F.col("outcome") == "ok"
    return (
        transfer_pages.selectExpr("*", "posexplode(arrivals) AS (place, row)")
        .withColumns(
            {
                "row_no": F.col("place") + 1,
                "squad_in": F.col("row.buyer"),
                "outcome": outcome,
            }
        )
        .withColumns({name: F.when(is_ok, field) for name, field in fields.items()})
        .select(
            "url",
            "fetched_at",
            "comp",
            "page_id",
            "row_no",
            "transfer_year",
            "squad_in",
            "outcome",
            *fields,
        )
    )


def validate_arrivals(
    transfer_pages: DataFrame, known_players: KnownPlayers, codes: CodeLists
) -> DataFrame:
    """Return the arrivals with a rejection `reason`, which is null for valid signings."""
    checked = known_players.check(extract_arrivals(transfer_pages, codes))
    reason = "CASE WHEN outcome != 'ok' THEN outcome WHEN NOT eligible THEN verdict END AS reason"
    return checked.selectExpr("url", "fetched_at", "comp", *SIGNING_COLUMNS, reason)


def find_transfer_page_errors(transfer_pages: DataFrame) -> DataFrame:
    """Return unparseable pages and club boxes as row 0, each with its `reason`."""
    reason = "explode(if(has_html, box_faults, array('no_html'))) AS reason"
    return transfer_pages.selectExpr("page_id", "0 AS row_no", "url", reason)
