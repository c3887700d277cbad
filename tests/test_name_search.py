from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.by_hand import names as by_hand
from tests.by_hand.names import match_greedily, ratio
from tests.comparing import assert_same_rows, collect_rows
from touchline.functions.spelling import BLOCK_RATIO, BitParallelNameIndex
from touchline.operators import name_search
from touchline.operators.close_names import find_close_matches
from touchline.operators.name_index import INITIAL_THRESHOLD, NameIndex
from touchline.operators.name_search import best_matches, match_one_to_one
from touchline.plans.nations import with_standard_codes, suggest_codes
from touchline.queries import names, statistics
from touchline.sources.lookups import CodeLists
from touchline.sources.tables import Inputs, Tables

TEXTS = st.text("ab cé😀", max_size=14)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block sizes so that even small test groups span multiple tiles."""
    monkeypatch.setattr(name_search, "SOURCE_BLOCK_ROWS", 8)
    monkeypatch.setattr(name_search, "TARGET_BLOCK_ROWS", 12)


def generate_names(
    seed: int, count: int, alphabet: str = "abcé ", longest: int = 7
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, longest)))
            for _ in range(count)
        }
    )


def make_single_group_df(spark, texts: list[str], column: str):
    return spark.createDataFrame(
        [("g", text) for text in texts], f"scope string, {column} string"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.lists(TEXTS, min_size=1, max_size=5))
def test_ratio_matches_reference_and_respects_upper_bound(text, targets):
    for target, upper_bound in zip(
        targets, BitParallelNameIndex(targets).ceilings(text, BLOCK_RATIO)
    ):
        assert BLOCK_RATIO.score(text, target) == ratio(text, target) <= upper_bound


def test_short_club_names_score_low_against_their_full_names():
    expected = {
        ("Betis", "Real Betis Balompié"): 0.417,
        ("Lyon", "Olympique Lyon"): 0.444,
    }
    assert {pair: round(BLOCK_RATIO.score(*pair), 3) for pair in expected} == expected


def test_best_matches_for_group_spanning_multiple_tiles(spark, tiny_blocks):
    texts = generate_names(1, 40)
    targets = generate_names(2, 60)
    sources_df = make_single_group_df(spark, texts, "text").union(
        spark.createDataFrame([("empty", "alone")])
    )
    targets_df = make_single_group_df(spark, targets, "match").selectExpr(
        "*", "match AS rank"
    )
    expected = [
        {
            "text": text,
            "match": match,
            "score": ratio(text, match),
            "place": rank,
            "choices": len(targets),
        }
        for text in texts
        for rank, match in enumerate(
            sorted(targets, key=lambda target: -ratio(text, target))[:2], 1
        )
    ]
    expected.append(
        {"text": "alone", "match": None, "score": None, "place": 1, "choices": 0}
    )
    assert_same_rows(
        best_matches(sources_df, targets_df, ["scope"], top=2).drop("scope", "rank"),
        expected,
    )


def test_best_match_is_found_even_when_threshold_equals_best_score(spark):
    texts = generate_names(10, 150, longest=30)
    targets = generate_names(11, 300, longest=140)
    expected = {
        text: max(targets, key=lambda target: ratio(text, target)) for text in texts
    }
    query_rows = [
        ("g", text, ratio(text, expected[text]) * (i % 3) / 2)
        for i, text in enumerate(texts)
    ]
    targets_df = make_single_group_df(spark, targets, "match").selectExpr(
        "*", "match AS rank"
    )
    actual_df = NameIndex(targets_df, ["scope"]).best_matches(
        spark.createDataFrame(query_rows, ["scope", "text", "floor"])
    )
    assert dict(actual_df.select("text", "match").collect()) == expected


def test_index_prunes_candidates_and_finds_best_match_for_misspelt_names(spark, given):
    rng = random.Random(5)
    targets = sorted({entry["player"] for entry in given["player_seasons"]})
    texts = {name: name for name in rng.sample(targets, 60)}
    for name in rng.choices(list(texts), k=90):
        offset = rng.randrange(len(texts[name]))
        texts[name] = (
            texts[name][:offset]
            + rng.choice(["", "e", "Z", "ø"])
            + texts[name][offset + rng.randint(0, 1) :]
        )
    query_rows = [("g", text, ratio(text, name)) for name, text in texts.items()]
    queries_df = spark.createDataFrame(query_rows, ["scope", "text", "floor"])
    index = NameIndex(
        make_single_group_df(spark, targets, "match").selectExpr("*", "match AS rank"),
        ["scope"],
    )
    expected = {
        text: max(targets, key=lambda target: ratio(text, target))
        for text in texts.values()
    }
    assert (
        dict(index.best_matches(queries_df).select("text", "match").collect())
        == expected
    )
    assert (
        sum(probe.names for probe in index.visits(queries_df).collect())
        < len(texts) * len(targets) / 10
    )

    zero_threshold_df = queries_df.selectExpr("scope", "text", "0D AS floor")
    assert (
        dict(index.best_matches(zero_threshold_df).select("text", "match").collect())
        == expected
    )
    passes = queries_df.selectExpr(
        "scope", "text", f"{INITIAL_THRESHOLD}D AS floor"
    ), index.with_raised_floors(zero_threshold_df)
    num_candidates = sum(
        probe.names for pass_df in passes for probe in index.visits(pass_df).collect()
    )
    assert num_candidates < len(texts) * len(targets) / 3


def test_matching_across_tiles_follows_greedy_order(spark, tiny_blocks):
    texts = generate_names(3, 24)
    targets = generate_names(4, 26)
    pairs_df = match_one_to_one(
        make_single_group_df(spark, texts, "text"),
        make_single_group_df(spark, targets, "match"),
        ["scope"],
    )
    assert sorted(pairs_df.select("text", "match").collect()) == sorted(
        match_greedily(texts, targets).items()
    )


@pytest.mark.parametrize("shared", ["", "FC "])
def test_large_group_with_tied_scores_is_matched_in_few_passes(
    spark, monkeypatch, shared
):
    texts = sorted(shared + f"{number:03d}" for number in range(700))
    targets = sorted(
        shared + f"{number:03d}".translate(dict(enumerate("abcdefghij", 48)))
        for number in range(700)
    )
    grid_calls, grid_class = [], name_search.TileGrid
    monkeypatch.setattr(
        name_search,
        "TileGrid",
        lambda *args: grid_calls.append(args) or grid_class(*args),
    )
    pairs_df = match_one_to_one(
        make_single_group_df(spark, texts, "text"),
        make_single_group_df(spark, targets, "match"),
        ["scope"],
    )
    expected = [
        (text, target, ratio(text, target)) for text, target in zip(texts, targets)
    ]
    assert sorted(pairs_df.select("text", "match", "score").collect()) == expected
    assert len(grid_calls) <= 5


def test_close_matches_finds_all_pairs_at_any_name_length(spark):
    rng = random.Random(5)
    targets = generate_names(6, 90, "abcdefghijklmnoПé ", 70) + generate_names(
        7, 9, longest=200
    )

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 1 + len(name) // 7)):
            offset = rng.randint(0, len(name))
            name = (
                name[:offset]
                + rng.choice(["", "x", "a"])
                + name[offset + rng.randint(0, 1) :]
            )
        return name

    texts = sorted({add_typos(name) for name in targets * 2})
    actual_df = find_close_matches(
        make_single_group_df(spark, texts, "text"),
        make_single_group_df(spark, targets, "match"),
        ["scope"],
        0.9,
    )
    expected = [
        (text, target)
        for text in texts
        for target in targets
        if ratio(text, target) > 0.9
    ]
    assert len(expected) > 100
    assert sorted(actual_df.select("text", "match").collect()) == expected


def test_player_name_resolution_matches_reference_when_clubs_span_tiles(
    spark, rough, monkeypatch
):
    monkeypatch.setattr(name_search, "SOURCE_BLOCK_ROWS", 2)
    monkeypatch.setattr(name_search, "TARGET_BLOCK_ROWS", 1)
    assert_same_rows(
        names.player_name_resolution(spark, rough.folder),
        by_hand.player_name_resolution(rough),
    )


def test_unique_country_name_prefix_resolves_to_country_code(spark):
    codes = CodeLists(
        {
            "nation_name": {
                "Germany": "DEU",
                "Peru": "PER",
                "Chile": "CHL",
                "China": "CHN",
            }
        }
    )
    stats_df = spark.createDataFrame(
        [(text, "or North") for text in ("de GER", "CHI", "PER", None)],
        ["nation", "comp"],
    )
    actual_df = suggest_codes(stats_df, stats_df.limit(0), codes).select(
        "raw_text", "suggested_code", "nation"
    )
    assert sorted(actual_df.collect()) == [("CHI", "CHL", "CHI"), ("GER", "DEU", "DEU")]


def test_misspelt_country_resolves_to_code_and_unknown_country_is_unchanged(
    spark, rough, tmp_path
):
    matches = {
        row["raw_text"]: row
        for row in collect_rows(
            names.nation_fuzzy_search(spark, rough.folder, tmp_path)
        )
    }
    updated_codes = Tables(
        spark, Inputs(rough.folder, code_maps=tmp_path / "code_maps")
    ).codes["nation_name"]
    assert updated_codes["Balbarria"] == "BAL" and "Nowhere" not in updated_codes
    assert (matches["Balbarria"]["nation"], matches["Balbarria"]["matched_text"]) == (
        "BAL",
        "Balbaria",
    )
    assert (matches["Nowhere"]["nation"], matches["Nowhere"]["accepted"]) == (
        "Nowhere",
        False,
    )
    known_codes = rough.code_list("nation_code") | rough.code_list("nation_name")
    normalise = rough.folder_of_names()
    prefixes = [name[:3] for name in rough.code_list("nation_name")]
    candidates = [
        normalise(candidate).lower()
        for candidate in [*known_codes, *known_codes.values(), *prefixes]
    ]
    for text, row in matches.items():
        assert text not in known_codes
        assert row["ratio"] == max(
            ratio(normalise(text).lower(), candidate) for candidate in candidates
        )


def test_clean_stats_job_can_fuzzy_match_unmapped_nations(spark, rough, tmp_path):
    stats_df = Tables(spark, rough.folder)["stat_rows"].where("kind = 'Goalkeeping'")
    stats_df.selectExpr("* EXCEPT (nation)", "'ba Balbarria' AS nation").write.parquet(
        f"{tmp_path}/misspelt"
    )
    inputs = Inputs(rough.folder, stat_rows=tmp_path / "misspelt")
    cleaned_df = statistics.clean_stats_job(spark, inputs, search_nations=True)
    assert {row["nation"] for row in collect_rows(cleaned_df)} == {"BAL"}


def test_raw_nationalities_resolve_by_lookup_or_fuzzy_match(spark):
    codes = CodeLists(
        {
            "nation_name": {"Germany": "DEU", "Peru": "PER"},
            "nation_code": {"GER": "DEU"},
        }
    )
    expected = [(text, "DEU", "listed") for text in ("Germany", "GER", "DEU")]
    expected += [
        (text, "DEU", "fuzzy") for text in (" germany", "Germanny", "Germanny")
    ]
    expected += [(text, None, "unknown") for text in ("Atlantis", "-", "", None)]
    nations_df = spark.createDataFrame(
        [(text,) for text, *_ in expected], "nation string"
    )
    assert_same_rows(
        with_standard_codes(nations_df, codes),
        [dict(zip(("nation", "code", "method"), row)) for row in expected],
    )
