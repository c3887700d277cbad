"""Reference name matching by exhaustive pairwise comparison, using the `difflib` similarity ratio."""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import cache
from itertools import pairwise

from tests.by_hand import Data, components, group_rows, only

TIERS = "exact folded born_only born_similar nation_born kept".split()


@cache
def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def edit_score(a: str, b: str) -> float:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return 1 - prev_row[-1] / max(len(a), len(b), 1)


def match_greedily(sources, targets) -> dict[str, str]:
    matches = {}
    for _, source, target in sorted(
        (-ratio(source, target), source, target)
        for source in sources
        for target in targets
    ):
        if source not in matches and target not in matches.values():
            matches[source] = target
    return matches


def parse_integer(text):
    return int(text) if text and re.fullmatch("[0-9]{1,9}", text) else None


def valid_stat_rows(data: Data):
    column_counts = {
        kind: len(columns)
        for (kind,), columns in group_rows(data["stat_columns"], "kind").items()
    }
    nations = data.code_list("nation_code")
    positions = data.code_list("stat_pos")
    for row in data["stat_rows"]:
        is_complete = None not in (
            row["cells"],
            row["player"],
            row["squad"],
        ) and " " in (row["comp"] or "")
        if is_complete and len(row["cells"]) == column_counts.get(row["kind"]):
            tokens = (row["nation"] or "").split()
            nation_code = tokens[1] if len(tokens) > 1 else row["nation"]
            cleaned_names = {
                "player": row["player"].split("\\")[0],
                "comp": row["comp"].split(" ", 1)[1],
            }
            yield row | cleaned_names | {
                "nation": nations.get(nation_code, nation_code),
                "pos": positions.get(row["pos"], row["pos"]),
            }


def _sorted_market_rows(data: Data):
    return sorted(data["market_rows"], key=lambda row: row["market_id"])


def _squads_by_league(data: Data):
    market_by_league = group_rows(_sorted_market_rows(data), "season", "comp")
    for key, lines in group_rows(valid_stat_rows(data), "season", "comp").items():
        market_squads = list(
            dict.fromkeys(
                row["squad"]
                for row in market_by_league[key]
                if row["squad"] is not None
            )
        )
        yield only(lines[0], "season comp"), {
            line["squad"] for line in lines
        }, market_squads


def _best(query, candidates, scorer=ratio):
    return max(candidates, key=lambda candidate: scorer(query, candidate))


def _build_club_match(league, squad, market_squad, method):
    score = (
        ratio(squad, market_squad) if method in ("only", "best", "matched") else None
    )
    return league | {
        "squad": squad,
        "market_squad": market_squad,
        "method": method,
        "ratio": score,
    }


def club_name_resolution(data: Data):
    overrides = data.code_list("club")
    for league, squads, market_squads in _squads_by_league(data):
        for squad in squads:
            if squad in overrides:
                yield _build_club_match(league, squad, overrides[squad], "override")
            elif market_squads:
                yield _build_club_match(
                    league,
                    squad,
                    _best(squad, market_squads),
                    "best" if market_squads[1:] else "only",
                )
            else:
                yield _build_club_match(league, squad, squad, "kept")


def club_match_edit_distance(data: Data):
    for league, squads, market_squads in _squads_by_league(data):
        for squad in (
            squads - data.code_list("club").keys() if market_squads[1:] else ()
        ):
            ratio_match = _best(squad, market_squads)
            edit_match = _best(squad, market_squads, edit_score)
            *_, runner_up_score, best_score = sorted(
                edit_score(squad, name) for name in market_squads
            )
            scores = {
                "edit_score": best_score,
                "runner_up_score": runner_up_score,
                "agrees": ratio_match == edit_match,
            }
            yield league | {
                "squad": squad,
                "market_squad": ratio_match,
                "edit_squad": edit_match,
            } | scores


def club_one_to_one_matching(data: Data):
    for league, squads, market_squads in _squads_by_league(data):
        overrides = {
            squad: name
            for squad, name in data.code_list("club").items()
            if squad in squads
        }
        matches = match_greedily(
            squads - overrides.keys(), set(market_squads) - set(overrides.values())
        )
        for squad in squads:
            method = (
                "override"
                if squad in overrides
                else "matched" if squad in matches else "unmatched"
            )
            yield _build_club_match(
                league, squad, (overrides | matches).get(squad), method
            )


def _rows_with_resolved_clubs(data: Data):
    club_matches = group_rows(club_name_resolution(data), "season", "comp", "squad")
    for line in valid_stat_rows(data):
        yield line | {
            "squad": club_matches[line["season"], line["comp"], line["squad"]][0][
                "market_squad"
            ]
        }


def _build_player_resolver(data: Data):
    ascii_fold = data.folder_of_names()
    market_by_club = group_rows(
        (row for row in _sorted_market_rows(data) if row["player"] is not None),
        "season",
        "squad",
    )

    @cache
    def resolve(season, squad, player, nation, born):
        roster = market_by_club[season, squad]
        folded_matches = [
            row["player"]
            for row in roster
            if ascii_fold(row["player"]) == ascii_fold(player)
        ]
        birth_year_rows = [
            row for row in roster if born is not None and row["born"] == born
        ]
        year_matches = [row["player"] for row in birth_year_rows]
        nation_matches = [
            row["player"]
            for row in birth_year_rows
            if nation is not None and row["nation"] == nation
        ]
        fuzzy_matches = [name for name in year_matches if ratio(player, name) > 0.9]
        tier_candidates = [
            [player] * (player in folded_matches),
            folded_matches,
            year_matches * (len(year_matches) == 1),
            fuzzy_matches,
            nation_matches,
            [player],
        ]
        return next(
            (tier, _best(player, candidates))
            for tier, candidates in zip(TIERS, tier_candidates)
            if candidates
        )

    return resolve


def _player_key(line):
    return (
        line["season"],
        line["squad"],
        line["player"],
        line["nation"],
        parse_integer(line["born"]),
    )


def player_name_resolution(data: Data):
    resolve = _build_player_resolver(data)
    columns = "season squad player nation born tier market_player".split()
    return [
        dict(zip(columns, key + resolve(*key)))
        for key in set(map(_player_key, _rows_with_resolved_clubs(data)))
    ]


def stream_clean_stats(data: Data):
    resolve = _build_player_resolver(data)
    return [
        line | {"player": resolve(*_player_key(line))[1]}
        for line in _rows_with_resolved_clubs(data)
    ]


def clean_stats_job(data: Data):
    columns = "stat_id season kind rk player nation pos squad comp age born cells"
    return [only(line, columns) for line in stream_clean_stats(data)]


def resolution_tier_report(data: Data):
    for (season,), rows in group_rows(player_name_resolution(data), "season").items():
        for tier in TIERS:
            ratios = [
                ratio(row["player"], row["market_player"])
                for row in rows
                if row["tier"] == tier
            ]
            yield {
                "season": season,
                "tier": tier,
                "names": len(ratios),
                "share": len(ratios) / len(rows),
                "renamed": sum(value < 1 for value in ratios),
                "doubtful": sum(value <= 0.9 for value in ratios),
                "mean_ratio": sum(ratios) / len(ratios) if ratios else None,
            }


def resolution_collisions(data: Data):
    for entity_type, rows, blocking_col, name_col in (
        ("club", club_name_resolution(data), "comp", "squad"),
        ("player", player_name_resolution(data), "squad", "player"),
    ):
        for key, group in group_rows(
            rows, "season", blocking_col, f"market_{name_col}"
        ).items():
            if len(names := sorted({row[name_col] for row in group})) > 1:
                collision = {
                    "subject": entity_type,
                    "source_count": len(names),
                    "source_names": names,
                }
                yield dict(zip(("season", "block", "market_name"), key)) | collision


def approx_name_matches(data: Data):
    market_by_season = group_rows(data["market_rows"], "season")
    for season, lines in group_rows(valid_stat_rows(data), "season").items():
        market_names = {row["player"] for row in market_by_season[season]} - {None}
        for name in {line["player"] for line in lines} - market_names:
            for candidate in market_names:
                if (
                    len(set(name) - set(candidate)) <= len(name) / 5
                    and ratio(name, candidate) > 0.9
                ):
                    yield {
                        "season": season[0],
                        "player": name,
                        "market_player": candidate,
                        "ratio": ratio(name, candidate),
                    }


def fuzzy_player_lookup(data: Data):
    entries_by_season = group_rows(
        sorted(data["player_seasons"], key=lambda entry: entry["entry_id"]), "season"
    )
    for (request_id,), (request, *_) in group_rows(
        data["scout_requests"], "request_id"
    ).items():
        entries, result = entries_by_season[(request["season"],)], {
            "request_id": request_id
        }
        if entries and None not in (request["squad"], request["player"]):
            for field in ("squad", "player"):
                query = request[field]
                candidates = [
                    entry[field] for entry in entries if entry[field] is not None
                ]
                result[f"best_{field}"] = best_match = (
                    query
                    if query in candidates
                    else _best(query, candidates) if candidates else None
                )
                result[f"{field}_ratio"] = (
                    ratio(query, best_match) if candidates else None
                )
            club_entries = [
                entry
                for entry in entries
                if result["best_squad"] == entry["squad"] is not None
            ]
            entry_ids = [
                entry["entry_id"]
                for entry in club_entries
                if entry["player"] == result["best_player"]
            ]
            yield result | {"entry_id": min(entry_ids, default=None)}


def player_identity_clusters(data: Data):
    ascii_fold = data.folder_of_names()
    rows = [
        row
        | {
            "name": ascii_fold(row["player"]),
            "shirt": None if row["shirt"] == "-" else row["shirt"],
        }
        for row in data["market_rows"]
    ]
    groups = group_rows(rows, "born", "nation", "name") | group_rows(
        rows, "born", "squad", "pos", "shirt"
    )
    edges = [
        pair
        for key, group in groups.items()
        if None not in key
        for pair in pairwise(group)
    ]
    person_ids = components(
        [row["market_id"] for row in rows],
        [(a["market_id"], b["market_id"]) for a, b in edges],
    )
    for cluster in group_rows(
        (row | {"person_id": person_ids[row["market_id"]]} for row in rows), "person_id"
    ).values():
        counts = {
            "cluster_rows": len(cluster),
            "spellings": len({row["player"] for row in cluster} - {None}),
        }
        yield from (only(row, "market_id person_id") | counts for row in cluster)
