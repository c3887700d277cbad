"""Extract raw text fields from the market site's stored HTML pages.

Only HTML parsing and traversal run in Python. Validation and type casting are done with column
expressions in `touchline.plans.crawl`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_batches,
    to_values,
)
from touchline.session import limit_arrow_batches
from touchline.sources.markup import (
    HtmlTreeParser,
    get_attribute,
    get_text_lines,
    get_text,
)

PAGE_KEY = ["page_id"]

# Selectors for the market site's HTML.
LIST_XPATH = ".//div[@id='yw1']"
TABLE_ROWS_XPATH = "table/tbody/tr"
FLAG_XPATH = "td/img[@class='flaggenrahmen']"
CLUB_LINK_XPATH = "td[@class='zentriert no-border-rechts']/a[@class='vereinprofil_tooltip tooltipstered']"
CLUB_NAME_XPATH = ".//div[@class='dataName']"
PLAYER_ROW_CLASSES = ("odd", "even")
PLAYER_VALUE_XPATH = "td[@class='rechts hauptlink']"
PLAYER_NOTE_XPATH = "td/a[@class='hide-for-small']"
CLUB_BOX_XPATH = ".//div[@class='box']"
CLUB_BOX_MARKER = "Out "
BUYER_XPATH = "div[@class='table-header']/a/img"
ARRIVALS_XPATH = "div[@class='responsive-table']"
ARRIVAL_NAME_XPATH = "td/div/span/a[@class='spielprofil_tooltip tooltipstered']"
ARRIVAL_SHORT_POSITION_XPATH = "td[@class='kurzpos-transfer-cell zentriert']"
ARRIVAL_LONG_POSITION_XPATH = "td[@class='pos-transfer-cell']"
ARRIVAL_VALUE_XPATH = "td[@class='rechts mw-transfer-cell']"
ARRIVAL_SELLER_XPATH = "td[@class='no-border-rechts zentriert']/a/img"
ARRIVAL_FEE_CLASSES = ("rechts ", "rechts bg_blau_20")


def read_league_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate league pages, extracting the club `links`."""
    return _parse_pages(
        pages, _extract_league_page, "links array<string>"
    ).dropDuplicates(PAGE_KEY)


def read_club_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate club pages, extracting `squad` and `players`. Both are null if either is missing."""
    return parse_club_pages(pages).dropDuplicates(PAGE_KEY)


def parse_club_pages(pages: DataFrame) -> DataFrame:
    """Parse club pages like `read_club_pages`, but leave deduplication to the caller."""
    player_ddl = "lines: array<string>, value: string, flag: string, note: string"
    return _parse_pages(
        pages, _extract_club_page, f"squad string, players array<struct<{player_ddl}>>"
    )


def read_transfer_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate transfer pages, extracting `arrivals` and reporting parse errors in `box_faults`."""
    field_names = ("buyer", "name", "flag", "position", "value", "seller", "fee")
    arrival_ddl = ", ".join(f"{name}: string" for name in field_names)
    extracted_ddl = f"arrivals array<struct<{arrival_ddl}>>, box_faults array<string>"
    return _parse_pages(pages, _extract_transfer_page, extracted_ddl).dropDuplicates(
        PAGE_KEY
    )


def _parse_pages(
    pages: DataFrame, extract_fn: Callable[[Element], tuple], extracted_ddl: str
) -> DataFrame:
    """Replace `html` with `has_html` and the fields returned by `extract_fn`. Supports streaming DataFrames.

    Duplicate pages within an Arrow batch are parsed once. Drop any remaining duplicates after parsing, so that
    only the small extracted fields are shuffled instead of the raw HTML.
    """
    limit_arrow_batches(pages.sparkSession)
    passthrough_cols = [name for name in pages.columns if name != "html"]
    schema = build_output_schema(
        pages, passthrough_cols, f"has_html boolean, {extracted_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    extracted_cols = schema.names[len(passthrough_cols) + 1 :]

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        parser = HtmlTreeParser()
        for batch in batches:
            batch = batch.take(
                np.unique(to_values(batch["page_id"]), return_index=True)[1]
            )
            values = zip(
                *(extract_fn(parser.read(html.as_py())) for html in batch["html"])
            )
            yield select_columns(batch, passthrough_cols) | {
                "has_html": batch["html"].is_valid()
            } | dict(zip(extracted_cols, values))

    return pages.mapInArrow(
        lambda batches: to_batches(parse_batches(batches), arrow_schema), schema
    )


def _extract_league_page(page: Element) -> tuple[list[str]]:
    clubs = page.find(LIST_XPATH)
    anchors = (
        []
        if clubs is None
        else clubs.findall(f"{TABLE_ROWS_XPATH}/{CLUB_LINK_XPATH}[@href]")
    )
    return ([get_attribute(anchor, "href") for anchor in anchors],)


def _extract_club_page(page: Element) -> tuple[str | None, list[dict] | None]:
    squad = get_text(page.find(CLUB_NAME_XPATH))
    players = page.find(LIST_XPATH)
    if not squad or players is None:
        return None, None
    rows = [
        row
        for row in players.findall(TABLE_ROWS_XPATH)
        if row.get("class") in PLAYER_ROW_CLASSES
    ]
    return squad, [_extract_player(row) for row in rows]


def _extract_player(row: Element) -> dict:
    value_cell = row.find(PLAYER_VALUE_XPATH)
    return {
        "lines": get_text_lines(row, without=value_cell),
        "value": get_text(value_cell),
        "flag": get_attribute(row.find(FLAG_XPATH), "title"),
        "note": get_attribute(row.find(PLAYER_NOTE_XPATH), "title"),
    }


def _extract_transfer_page(page: Element) -> tuple[list[dict], list[str]]:
    boxes = page.findall(CLUB_BOX_XPATH)
    arrivals = []
    errors = [] if boxes else ["no_boxes"]
    for box in boxes:
        if CLUB_BOX_MARKER not in get_text(box):
            continue
        buyer, table = get_attribute(box.find(BUYER_XPATH), "alt"), box.find(
            ARRIVALS_XPATH
        )
        if buyer is not None and table is not None:
            arrivals += [
                _extract_arrival(row, buyer) for row in table.findall(TABLE_ROWS_XPATH)
            ]
        elif buyer is not None or table is not None:
            errors.append("no_buyer" if buyer is None else "no_table")
    return arrivals, errors


def _extract_arrival(row: Element, buyer: str) -> dict:
    position = get_text(row.find(ARRIVAL_SHORT_POSITION_XPATH))
    fee_cells = (
        cell for cell in row.findall("td") if cell.get("class") in ARRIVAL_FEE_CLASSES
    )
    return {
        "buyer": buyer,
        "name": get_text(row.find(ARRIVAL_NAME_XPATH)),
        "flag": get_attribute(row.find(FLAG_XPATH), "title"),
        "position": (
            get_text(row.find(ARRIVAL_LONG_POSITION_XPATH))
            if position == ""
            else position
        ),
        "value": get_text(row.find(ARRIVAL_VALUE_XPATH)),
        "seller": get_attribute(row.find(ARRIVAL_SELLER_XPATH), "alt"),
        "fee": get_text(next(fee_cells, None)),
    }
