"""Reference season aggregation that materialises every joined row and sums with exact decimal arithmetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal

from tests.by_hand import Data, group_rows, only
from tests.by_hand.names import parse_integer, clean_stats_job

IDENTITY_COLUMNS = "season player nation pos squad comp age born"


def _number(cell):
    return (
        Decimal(cell)
        if cell and re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]{1,6})?", cell)
        else None
    )


def _metrics(data: Data):
    return list(dict.fromkeys(column["metric"] for column in data["stat_columns"]))


def _wide_rows(data: Data):
    gk_playing_time = [
        ("Goalkeeping", metric) for metric in ("mp", "starts", "mins", "min_90")
    ]
    columns_by_kind = group_rows(
        (
            c
            for c in data["stat_columns"]
            if (c["kind"], c["metric"]) not in gk_playing_time
        ),
        "kind",
    )
    typed_lines = [
        line | {name: parse_integer(line[name]) for name in ("age", "born")}
        for line in clean_stats_job(data)
    ]
    null_row = dict.fromkeys(_metrics(data))
    for lines in group_rows(typed_lines, *IDENTITY_COLUMNS.split()).values():
        rows, joined_metrics = [], set()
        for (kind,), columns in sorted(columns_by_kind.items()):
            cell_indices = {
                column["metric"]: column["cell_no"] - 1 for column in columns
            }
            raw_rows = [line["cells"] for line in lines if line["kind"] == kind]
            parsed_rows = [
                {
                    metric: _number(cells[index])
                    for metric, index in cell_indices.items()
                }
                for cells in raw_rows
            ]
            left_by_key, right_by_key = group_rows(
                rows, *joined_metrics & cell_indices.keys()
            ), group_rows(parsed_rows, *joined_metrics & cell_indices.keys())
            join_keys = left_by_key.keys() | right_by_key.keys()
            rows = [
                left | right
                for key in join_keys
                for left in left_by_key[key] or [null_row]
                for right in right_by_key[key] or [{}]
            ]
            joined_metrics |= cell_indices.keys()
        yield from (only(lines[0], IDENTITY_COLUMNS) | row for row in rows)


def wide_stats_job(data: Data):
    for row, count in Counter(tuple(row.items()) for row in _wide_rows(data)).items():
        yield {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in row
        } | {"copies": count}


def season_rollup_job(data: Data):
    metrics = _metrics(data)
    for key, rows in group_rows(
        _wide_rows(data), "season", "player", "nation", "age"
    ).items():
        if None in key:
            continue
        totals = {
            metric: float(sum(row[metric] or 0 for row in rows)) for metric in metrics
        }
        dist_count = sum(row["dist"] is not None for row in rows)
        totals["dist"] = (
            0.0
            if totals["sh"] == 0
            else totals["dist"] / dist_count if dist_count else None
        )
        if totals["min_90"] < 1:
            totals["min_90"] = float(round(totals["min_90"]))
        for rule in data["rate_rules"]:
            added, subtracted, divisor = (
                sum(map(totals.get, rule[part]))
                for part in ("added", "subtracted", "divisor")
            )
            totals[rule["metric"]] = (
                (added - subtracted) / divisor * rule["factor"] if divisor > 0 else 0.0
            )
        rows.sort(
            key=lambda row: (
                row["pos"] is None,
                row["pos"] or "",
                row["squad"],
                row["comp"],
                row["born"] or 0,
            )
        )
        born = next((row["born"] for row in rows if row["born"] is not None), None)
        rounded = {
            name: value and round(value * 100) / 100 for name, value in totals.items()
        }
        yield only(rows[0], "season player nation age") | {"born": born} | rounded


def _last_clubs(data: Data):
    priority = {False: 0, True: 1, None: 2}
    player_groups = group_rows(
        data["market_rows"], "season", "player", "born", "nation"
    ).values()
    deduplicated = [
        max(rows, key=lambda row: (priority[row["last_club"]], row["market_id"]))
        for rows in player_groups
    ]
    return group_rows(deduplicated, "season", "player", "born")


def player_season_job(data: Data):
    market_by_key = _last_clubs(data)
    market_columns = "nation pos squad comp market_value"
    for row in season_rollup_job(data):
        for match in market_by_key[row["season"], row["player"], row["born"]] or [
            dict.fromkeys(market_columns.split())
        ]:
            yield row | only(match, market_columns)


def market_match_audit(data: Data):
    players_by_key = group_rows(season_rollup_job(data), "season", "player", "born")
    market_by_key = _last_clubs(data)
    for season in {key[0] for key in players_by_key.keys() | market_by_key.keys()}:
        matches = [
            market_by_key.get(key, [])
            for key, rows in players_by_key.items()
            if key[0] == season
            for _ in rows
        ]
        match_counts = [len(market_rows) for market_rows in matches]
        yield {
            "season": season,
            "players": len(match_counts),
            "unmatched": match_counts.count(0),
            "matched_once": match_counts.count(1),
            "multiplied": sum(count > 1 for count in match_counts),
            "final_rows": sum(match_counts) + match_counts.count(0),
            "unvalued": sum(
                row["market_value"] is None
                for market_rows in matches
                for row in market_rows
            ),
            "market_only": sum(
                len(rows)
                for key, rows in market_by_key.items()
                if key[0] == season and key not in players_by_key
            ),
        }


def player_season_publish(data: Data):
    built_rows = [row | {"origin": "built"} for row in player_season_job(data)]
    built_seasons = {row["season"] for row in built_rows}
    archive_rows = [
        row | {"origin": "archive"}
        for row in data["player_seasons"]
        if row["season"] not in built_seasons
    ]
    for rows in group_rows(built_rows + archive_rows, "season", "comp").values():
        values = [
            row["market_value"] for row in rows if row["market_value"] is not None
        ]
        yield only(rows[0], "season comp origin") | {
            "entries": len(rows),
            "players": len({row["player"] for row in rows}),
            "squads": len({row["squad"] for row in rows} - {None}),
            "valued": len(values),
            "total_value": sum(values) if values else None,
            "starters": sum(15 < (row["min_90"] or 0) < math.inf for row in rows),
        }
