"""Reference page parsers. Unlike the library, these normalise the HTML to XML and traverse the DOM."""

from __future__ import annotations

import re
from html import escape, unescape
from urllib.parse import urlsplit
from xml.dom.minidom import parseString

from tests.by_hand import Data, group_rows, only

MALFORMED = object()
MARKET_COLUMNS = "page_id row_no season comp squad shirt player pos age born nation market_value last_club"
SIGNING_COLUMNS = "page_id row_no transfer_year squad_in player_in nation_in pos_in market_value squad_out fee"


def _parse_html(html):
    html = re.sub(r"(?s)<!DOCTYPE[^>]*>|<script.*?</script>", "", html or "")
    html = re.sub(r"<(img|br|meta)\b([^>]*?)/?>", r"<\1\2/>", html)
    html = re.sub(r"&[a-zA-Z]+;", lambda entity: escape(unescape(entity[0])), html)
    return parseString(f"<all>{html}</all>")


def _at(node, path):
    nodes = [node]
    for tag, class_filter, class_name in re.findall(r"(\w+)(\[([^\]]*)\])?", path):
        nodes = [
            child
            for parent in nodes
            for child in parent.childNodes
            if child.nodeName == tag
        ]
        nodes = [
            child
            for child in nodes
            if not class_filter or child.getAttribute("class") == class_name
        ]
    return nodes


def _texts(node, excluded_node=None):
    if node.nodeType == node.TEXT_NODE:
        return [node.data]
    return [
        text
        for child in node.childNodes
        if child is not excluded_node
        for text in _texts(child, excluded_node)
    ]


def _find_first(node, path, attribute=None):
    for element in _at(node, path):
        return (
            element.getAttribute(attribute) if attribute else "".join(_texts(element))
        ).strip()
    return None


def _find_divs(document, attribute, value):
    return [
        div
        for div in document.getElementsByTagName("div")
        if div.getAttribute(attribute) == value
    ]


def _deduplicate_pages(pages):
    return list({page["page_id"]: page for page in pages}.values())


def _parse_euros(text):
    amount = (text or "")[1:].strip()
    for suffix, multiplier in (("m", 1e6), ("Th.", 1e3)):
        if amount.endswith(suffix):
            digits = amount.removesuffix(suffix)
            is_number = re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]{1,6})?", digits)
            return int(float(digits) * multiplier) if is_number else MALFORMED
    return None


def _parse_birth_year_and_age(text):
    tokens = text.split(", ", 1)[-1].split()
    if len(tokens) < 2:
        return None, None
    age = tokens[1].partition("(")[2].rpartition(")")[0]
    raw_values = tokens[0], age[1:] if len(age) > 2 else age
    return [
        int(value) if re.fullmatch("[0-9]{1,9}", value) else None
        for value in raw_values
    ]


def _parse_player_rows(data: Data):
    positions = data.code_list("fine_pos")
    nations = data.code_list("nation_name")
    for page in _deduplicate_pages(data["club_pages"]):
        document = _parse_html(page["html"])
        name_divs, roster_divs = _find_divs(document, "class", "dataName"), _find_divs(
            document, "id", "yw1"
        )
        if not name_divs or not roster_divs:
            yield page | {
                "row_no": 0,
                "reason": "no_html" if page["html"] is None else "no_list",
                "line_count": None,
            }
            continue
        rows = [
            row
            for row in _at(roster_divs[0], "table/tbody/tr")
            if row.getAttribute("class") in ("odd", "even")
        ]
        for row_no, row in enumerate(rows, 1):
            value_cell = next(iter(_at(row, "td[rechts hauptlink]")), None)
            lines = [text.strip() for text in _texts(row, value_cell) if text.strip()]
            value = _parse_euros(_find_first(row, "td[rechts hauptlink]"))
            flag_title = _find_first(row, "td/img[flaggenrahmen]", "title")
            reject_conditions = {
                "short_row": len(lines) < 4,
                "no_value_cell": value_cell is None,
                "bad_money": value is MALFORMED,
                "no_flag": flag_title is None,
            }
            record = page | {"row_no": row_no, "line_count": len(lines)}
            record["reason"] = next(
                (reason for reason, applies in reject_conditions.items() if applies),
                None,
            )
            if record["reason"] is None:
                transfer_note = _find_first(row, "td/a[hide-for-small]", "title") or ""
                record["born"], record["age"] = _parse_birth_year_and_age(lines[3])
                record.update(
                    squad="".join(_texts(name_divs[0])).strip(),
                    shirt=lines[0],
                    player=lines[1],
                )
                record.update(
                    pos=positions.get(lines[2], lines[2]),
                    nation=nations.get(flag_title, flag_title),
                    market_value=value,
                )
                record["last_club"] = transfer_note.startswith(
                    ("Joined as a winter arrival from", "Returned after loan")
                )
            yield record


def league_club_links(data: Data):
    stored_urls = {
        page["url"] for page in data["club_pages"] if page["html"] is not None
    }
    links = []
    for page in data["league_pages"]:
        base_url = urlsplit(page["url"])
        for clubs_div in _find_divs(_parse_html(page["html"]), "id", "yw1")[:1]:
            path = "table/tbody/tr/td[zentriert no-border-rechts]/a[vereinprofil_tooltip tooltipstered]"
            for href in (
                anchor.getAttribute("href").strip() for anchor in _at(clubs_div, path)
            ):
                links.append(
                    page
                    | {
                        "club_url": (
                            f"{base_url.scheme}://{base_url.netloc}{href}"
                            if href[:1] == "/"
                            else href
                        )
                    }
                )
    for pages in group_rows(links, "season", "comp", "club_url").values():
        yield only(pages[0], "season comp club_url") | {
            "times_listed": len(_deduplicate_pages(pages)),
            "first_seen": min(page["fetched_at"] for page in pages),
            "is_stored": pages[0]["club_url"] in stored_urls,
        }


def market_rows_job(data: Data, extra_columns: str = ""):
    return [
        only(row, f"{MARKET_COLUMNS} {extra_columns}")
        for row in _parse_player_rows(data)
        if row["reason"] is None
    ]


def stream_club_pages(data: Data):
    return market_rows_job(data, "fetched_at")


def club_page_rejects(data: Data):
    return [
        only(row, "page_id row_no url reason line_count")
        for row in _parse_player_rows(data)
        if row["reason"]
    ]


def market_refetch_upsert(data: Data):
    for rows in group_rows(market_rows_job(data, "url fetched_at"), "url").values():
        _, latest_page_id = max((row["fetched_at"], row["page_id"]) for row in rows)
        yield from (row for row in rows if row["page_id"] == latest_page_id)


def stream_crawl_progress(data: Data):
    rows_by_page = group_rows(_parse_player_rows(data), "page_id")
    midnight = {"hour": 0, "minute": 0, "second": 0, "microsecond": 0}
    pages_with_day = [
        page | {"day_start": page["fetched_at"].replace(**midnight)}
        for page in _deduplicate_pages(data["club_pages"])
    ]
    for pages in group_rows(pages_with_day, "day_start", "season", "comp").values():
        row_numbers = [
            row["row_no"] for page in pages for row in rows_by_page[(page["page_id"],)]
        ]
        yield only(pages[0], "day_start season comp") | {
            "fetches": len(pages),
            "urls": len({page["url"] for page in pages}),
            "failed": row_numbers.count(0),
            "player_rows": len(row_numbers) - row_numbers.count(0),
        }


def _parse_arrivals(data: Data):
    positions = data.code_list("coarse_pos")
    nations = data.code_list("nation_name")
    for page in _deduplicate_pages(data["transfer_pages"]):
        rows = [
            (buyer, row)
            for box in _find_divs(_parse_html(page["html"]), "class", "box")
            if "Out " in "".join(_texts(box))
            and (buyer := _find_first(box, "div[table-header]/a/img", "alt"))
            is not None
            for table in _at(box, "div[responsive-table]")[:1]
            for row in _at(table, "table/tbody/tr")
        ]
        for row_no, (buyer, row) in enumerate(rows, 1):
            position = _find_first(row, "td[kurzpos-transfer-cell zentriert]")
            fee = _find_first(row, "td[rechts ]")
            fields = {
                "player_in": _find_first(
                    row, "td/div/span/a[spielprofil_tooltip tooltipstered]"
                ),
                "nation_in": _find_first(row, "td/img[flaggenrahmen]", "title"),
                "pos_in": (
                    _find_first(row, "td[pos-transfer-cell]")
                    if position == ""
                    else position
                ),
                "market_value": _find_first(row, "td[rechts mw-transfer-cell]"),
                "squad_out": _find_first(
                    row, "td[no-border-rechts zentriert]/a/img", "alt"
                ),
                "fee_text": (
                    _find_first(row, "td[rechts bg_blau_20]") if fee is None else fee
                ),
            }
            is_complete = None not in fields.values()
            fields.update(
                market_value=_parse_euros(fields["market_value"]),
                fee=_parse_euros(fields["fee_text"]),
            )
            fields["nation_in"] = nations.get(fields["nation_in"], fields["nation_in"])
            fields["pos_in"] = positions.get(fields["pos_in"], fields["pos_in"])
            outcome = (
                "incomplete"
                if not is_complete
                else "bad_money" if MALFORMED in fields.values() else "ok"
            )
            fields = fields if outcome == "ok" else dict.fromkeys(fields)
            yield page | fields | {
                "row_no": row_no,
                "squad_in": buyer,
                "outcome": outcome,
            }


def _valid_signings(data: Data):
    ascii_fold = data.folder_of_names()
    entries_by_season = group_rows(data["player_seasons"], "season")
    for row in _parse_arrivals(data):
        entries = entries_by_season[
            (f"{row['transfer_year'] - 1}_{row['transfer_year']}",)
        ]
        if row["outcome"] == "ok" and any(
            entry["squad"] == row["squad_in"] for entry in entries
        ):
            nation_matches = [
                entry for entry in entries if entry["nation"] == row["nation_in"]
            ]
            squads = [
                entry["squad"]
                for entry in nation_matches
                if ascii_fold(entry["player"]) == ascii_fold(row["player_in"])
            ]
            if 1 in (
                squads.count(row["squad_out"]),
                len(squads) - squads.count(row["squad_in"]),
            ):
                yield row


def transfer_page_arrivals(data: Data):
    return [
        only(row, f"{SIGNING_COLUMNS} outcome fee_text")
        for row in _parse_arrivals(data)
    ]


def transfer_rows_job(data: Data):
    return [only(row, SIGNING_COLUMNS) for row in _valid_signings(data)]


def stream_transfer_pages(data: Data):
    key_columns = "transfer_year squad_in player_in nation_in squad_out"
    for rows in group_rows(_valid_signings(data), *key_columns.split()).values():
        rows.sort(key=lambda row: (row["fetched_at"], row["page_id"], row["row_no"]))
        timestamps = {
            "first_seen": rows[0]["fetched_at"],
            "last_seen": rows[-1]["fetched_at"],
        }
        yield only(rows[-1], f"{key_columns} pos_in market_value fee") | timestamps | {
            "sightings": len(_deduplicate_pages(rows))
        }
