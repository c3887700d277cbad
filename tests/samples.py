"""Builders for small test inputs. All names, pages and data errors are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.by_hand import Data

# Nullable columns of each table that grows with the dataset.
NULLABLE_COLUMNS = {
    "stat_rows": "rk player nation pos squad comp age born cells",
    "market_rows": "squad shirt player pos age born nation market_value last_club",
    "player_seasons": "nation pos squad comp born market_value min_90 gls p_cmp",
    "transfers": "squad_in player_in nation_in pos_in market_value squad_out fee",
    "scout_requests": "season squad player top_k",
    "league_pages": "",
    "club_pages": "",
    "transfer_pages": "",
}
TABLES = (*NULLABLE_COLUMNS, "stat_columns", "rate_rules", "code_maps", "value_model")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def player_row_html(
    name="Ana",
    position="Left-Back",
    birth="Jun 8, 1997 (27)",
    value="€1.25m",
    flag="Balbaria",
    note=None,
):
    return (
        '<tr class="odd"><td><div>7</div></td><td>'
        + (f'<a class="hide-for-small" title="{note}"></a>' if note else "")
        + f"<table><tbody><tr><td>{name}</td></tr><tr><td>{position}</td></tr></tbody></table></td><td>{birth}</td>"
        + (f'<td><img title="{flag}" class="flaggenrahmen"><br></td>' if flag else "")
        + ("" if value is None else f'<td class="rechts hauptlink">{value}</td>')
        + "</tr>"
    )


def club_page_html(*rows: str, club: str = "Tor &amp; Sons FC") -> str:
    return (
        "<html><head><script>var decoy = '<div id=\"yw1\"></div>';</script></head><body>"
        f'<!-- <div class="dataName">decoy</div> --><div class="dataName"> <h1>{club}</h1>&nbsp;</div>'
        f'<div id="yw1"><table><tbody>{"".join(rows)}<tr class="total"><td>9</td></tr></tbody></table></div>'
        "</body></html>"
    )


def arrival_row_html(
    name, seller, flag="Balbaria", short="CB", value="€2.00m", fee="€8.20m"
):
    return (
        f'<tr><td><div><span><a class="spielprofil_tooltip tooltipstered">{name}</a></span></div></td>'
        f'<td><img class="flaggenrahmen" title="{flag}"></td><td class="pos-transfer-cell">Left Winger</td>'
        f'<td class="kurzpos-transfer-cell zentriert">{short}</td><td class="rechts mw-transfer-cell">{value}</td>'
        + (
            f'<td class="no-border-rechts zentriert"><a><img alt="{seller} "></a></td>'
            if seller
            else ""
        )
        + f'<td class="rechts "><a>{fee}</a></td></tr>'
    )


def club_transfers_html(buyer: str | None, *rows: str) -> str:
    header = (
        f'<div class="table-header"><a><img alt=" {buyer}"></a></div>' if buyer else ""
    )
    table = '<div class="responsive-table"><table><thead>{}</thead><tbody>{}</tbody></table></div>'
    departures = table.format("Out Fee", arrival_row_html("Gone Away", "Elsewhere"))
    return f'<div class="box">{header}{table.format("In Fee", "".join(rows))}{departures}</div>'


def write_table(
    rows: list[dict], name: str, schema_dir: str | Path, path: Path
) -> None:
    """Write rows to a single Parquet file, using the schema of table `name` in `schema_dir`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{schema_dir}/{name}.parquet")), path
    )


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Write a small dataset of edge cases: hot keys, duplicates, ties, nulls and invalid rows."""
    data, rng = Data(source_dir), random.Random(7)
    for add_edge_cases in (
        _add_entry_edge_cases,
        _add_transfer_edge_cases,
        _add_request_edge_cases,
        _add_name_edge_cases,
        _add_page_edge_cases,
    ):
        add_edge_cases(data, rng)
    for name, columns in NULLABLE_COLUMNS.items():
        rows = data[name]
        for row_id, row in enumerate(rows, 1):
            row[next(iter(row))] = row_id
            row.update(
                {column: None for column in columns.split() if rng.random() < 0.02}
            )
        if name.endswith(("_pages", "_requests")):
            rows += rng.choices(rows, k=4)
        rng.shuffle(rows)
    for name in TABLES:
        write_table(data[name], name, source_dir, output_dir / f"{name}.parquet")


def _add_entry_edge_cases(data: Data, dice: random.Random) -> None:
    entries = data["player_seasons"]
    template = next(
        e
        for e in entries
        if e["season"] == "2015_2016" and e["market_value"] and e["min_90"] > 15
    )
    for entry in entries:
        entry["season"] = max(entry["season"], "2015_2016")
        overrides = [{"squad": "Hot FC"}, {"player": "Jo Hot", "nation": "BAL"}]
        overrides = [override for override in overrides if dice.random() < 1 / 3]
        overrides += [
            dice.choice(
                [{"min_90": value} for value in (15.0, float("nan"), float("inf"))]
                + [{}] * 40
            )
        ]
        for override in overrides:
            entry.update(override)
    null_stats_entry = template | dict.fromkeys(list(template)[10:])
    entries += [
        template | {"market_value": dice.choice([0, 10**5, 10**7, None])}
        for _ in range(60)
    ]
    entries += [template | {"season": "2010_2011"}]
    entries += [
        entry | {"season": "2011_2012"}
        for entry in (
            null_stats_entry,
            null_stats_entry,
            template,
            template | {"market_value": 5},
        )
    ]
    entries += [
        template
        | {
            "season": "2017_2018",
            "player": "Zoë Sølberg",
            "nation": "BAL",
            "squad": "Old FC",
        }
    ]
    entries += [template | {"season": "2020_2021"}]


def _add_transfer_edge_cases(data: Data, dice: random.Random) -> None:
    transfers, entries = data["transfers"], data["player_seasons"]
    for _ in range(60):
        entry, other_entry = dice.choices(entries, k=2)
        transfer = {
            "transfer_year": int(entry["season"][5:]),
            "player_in": entry["player"],
            "squad_in": other_entry["squad"],
        }
        details = {"nation_in": entry["nation"], "pos_in": dice.choice(["DF", "MF"])}
        details["fee"] = dice.choice([0, 10**6, 10**8])
        transfers.append(
            transfers[0]
            | transfer
            | details
            | {"squad_out": dice.choice([entry, entry, other_entry])["squad"]}
        )
    transfers += [dict(transfers[-1]) for _ in range(20)]


def _add_request_edge_cases(data: Data, dice: random.Random) -> None:
    requests = data["scout_requests"]
    entries = data["player_seasons"]
    for entry in dice.choices(entries, k=25) + entries[-7:]:
        request = requests[0] | {
            name: entry[name] for name in ("season", "squad", "player")
        }
        requests.append(
            request | {"top_k": dice.choice([None, -1, 0, 1, 3, 60, 100, 101])}
        )
        if dice.random() < 0.3:
            requests.append(
                request
                | {
                    "player": entry["player"][1:].lower(),
                    "squad": dice.choice(["", "Hot", "FC"]),
                }
            )
            requests.append(request | {"player": entry["player"] + "s"})


def _add_name_edge_cases(data: Data, dice: random.Random) -> None:
    stat_rows, market_rows = data["stat_rows"], data["market_rows"]
    for row in dice.choices(market_rows, k=60):
        name = row["player"] or ""
        name_variant = {
            "player": dice.choice(
                [name, name + "s", name[:-1], name.replace("e", "é"), name.upper()]
            )
        }
        market_rows.append(
            row
            | name_variant
            | {"nation": dice.choice([row["nation"], "BAL", "Balbarria", "Nowhere"])}
        )
        row.update(dice.choice([{}, {"player": name[1:]}, {"player": 'A "B", C '}]))
    for stat_row in dice.choices(stat_rows, k=60):
        cells = list(stat_row["cells"])
        cells[dice.randrange(len(cells))] = dice.choice(
            ["3", "0.50", "-0", "", None, "NaN", "1,204", " 2", "7\n"]
        )
        stat_rows += [
            stat_row
            | {
                "cells": cells,
                "loaded_at": NEW_YEAR - timedelta(hours=dice.choice([0, 1])),
            },
            dict(stat_row),
        ]
    stat_rows += [dict(stat_rows[0]) for _ in range(40)]
    overrides = [
        {"squad": "Zovmuquay"},
        {"squad": ""},
        {"comp": "xx No Market"},
        {"comp": "Comp"},
        {"kind": "Other"},
    ]
    for override in overrides:
        stat_rows += [stat_row | override for stat_row in stat_rows[:3]]
    stat_rows += [
        stat_rows[1] | {"cells": []},
        stat_rows[1] | {"age": "25-114"},
        stat_rows[1] | {"nation": " a  b c"},
    ]


def _add_page_edge_cases(data: Data, dice: random.Random) -> None:
    rows = [
        player_row_html(),
        player_row_html(
            "Bo<!-- parts the text -->Lin",
            birth="Jun 8, 1997",
            value="€500Th.",
            note="Returned after loan",
        ),
        player_row_html(
            "&nbsp;Cé d&#39;Or ",
            "Sweeper",
            "Jun 8, 1997 (†27)",
            "€8.20m",
            "Atlantis",
            "returned after loan",
        ),
        player_row_html(
            birth="- (-)", value="-", note="Joined as a winter arrival from X"
        ),
        *(
            player_row_html(**invalid_field)
            for invalid_field in (
                {"birth": ""},
                {"value": None},
                {"value": "€1,50m"},
                {"flag": None},
            )
        ),
    ]
    pages = [
        club_page_html(*rows),
        club_page_html(rows[0]),
        club_page_html(rows[3]),
        club_page_html(),
        club_page_html(rows[-1]),
    ]
    for hours, html in zip((-1, 0, 0, 1, 2, 3, 4), [*pages, "<p>404</p>", None]):
        fetch = {"html": html, "fetched_at": NEW_YEAR + timedelta(hours=hours)}
        data["club_pages"].append(data["club_pages"][0] | fetch)
    arrivals = [
        arrival_row_html("Zoe Solberg", "Old FC", short=" ", fee="free transfer"),
        arrival_row_html("Zoe Solberg", "Old FC"),
        arrival_row_html("Zoë Sølberg", "Loan Parent FC", value="-"),
        arrival_row_html("Jo Hot", "Old FC"),
        arrival_row_html("Zoe Solberg", None),
        arrival_row_html("Zoe Solberg", "Old FC", fee="Loan fee:€1.20m"),
    ]
    transfers_html = (
        club_transfers_html("Hot FC", *arrivals)
        + club_transfers_html(None, arrivals[1])
        + club_transfers_html("Unknown FC", arrivals[1])
    )
    for hours, html in enumerate(
        [transfers_html, club_transfers_html("Hot FC", arrivals[0]), None]
    ):
        fetch = {
            "transfer_year": 2018,
            "fetched_at": NEW_YEAR + timedelta(hours=hours),
            "html": html,
        }
        data["transfer_pages"].append(data["transfer_pages"][0] | fetch)
    data["league_pages"] += [
        dict(data["league_pages"][0]),
        data["league_pages"][0] | {"html": None},
    ]
