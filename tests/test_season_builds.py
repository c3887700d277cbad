"""Tests for incremental builds: each season is built from its own rows, and only when they change."""

from __future__ import annotations

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from tests.by_hand import Data, group_rows, seasons
from tests.by_hand.names import clean_stats_job
from tests.comparing import assert_same_rows
from tests.samples import TABLES, write_table
from tests.stopping import get_partition_values, list_visible_files
from touchline.operators.fingerprints import combine_fingerprints, compute_fingerprints
from touchline.queries import statistics
from touchline.sources.tables import Inputs, Tables

TIMESTAMP_COLUMNS = {"stat_rows": "loaded_at", "market_rows": "scraped_at"}


@pytest.fixture(scope="module")
def dated(rough, tmp_path_factory) -> Data:
    """Return data in three yearly batches: some squad lists only, then all statistics, then one season's late squad lists."""
    data = Data(rough.folder)
    output_dir = tmp_path_factory.mktemp("dated")
    for row in data["stat_rows"]:
        row["loaded_at"] = row["loaded_at"].replace(2022, 12, 31, 23)
    for row in data["market_rows"]:
        is_late = row["season"] == "2021_2022" and row["market_id"] % 3
        row["scraped_at"] = row["scraped_at"].replace(
            2023 if is_late else 2021 + row["market_id"] % 2, 1, 1, 0
        )
    for name in TABLES:
        write_table(data[name], name, rough.folder, output_dir / f"{name}.parquet")
    return Data(output_dir)


def reference_season_stats(data: Data, year: int):
    snapshot = Data(data.folder)
    changed_seasons = set()
    for table, timestamp_col in TIMESTAMP_COLUMNS.items():
        snapshot[table] = [
            row
            for row in data[table]
            if row[timestamp_col].astimezone(UTC).year <= year
        ]
        changed_seasons |= {
            row["season"]
            for row in data[table]
            if row[timestamp_col].astimezone(UTC).year == year
        }
    stats_by_season = group_rows(clean_stats_job(snapshot), "season")
    for (season,), entries in group_rows(
        seasons.player_season_job(snapshot), "season"
    ).items():
        market_values = [
            entry["market_value"]
            for entry in entries
            if entry["market_value"] is not None
        ]
        yield {
            "delivery_year": year,
            "season": season,
            "rebuilt": season in changed_seasons,
            "stat_lines": len(stats_by_season[season,]),
            "entries": len(entries),
            "unmatched": sum(entry["comp"] is None for entry in entries),
            "played": sum(entry["mins"] > 0 for entry in entries),
            "valued": len(market_values),
            "total_value": sum(market_values),
        }


def test_rerun_rebuilds_only_season_with_changed_market_rows(spark, rough, tmp_path):
    incomplete_df = Tables(spark, rough.folder)["market_rows"].where(
        "season != '2022_2023' OR market_id % 2 = 0"
    )
    incomplete_df.write.parquet(f"{tmp_path}/incomplete")
    statistics.player_season_job(
        spark, Inputs(rough.folder, market_rows=tmp_path / "incomplete"), tmp_path
    )
    files_before = list_visible_files(tmp_path / "built_seasons")
    actual_df = statistics.player_season_job(spark, rough.folder, tmp_path)
    assert_same_rows(actual_df.drop("entry_id"), seasons.player_season_job(rough))
    assert get_partition_values(
        files_before ^ list_visible_files(tmp_path / "built_seasons")
    ) == {"2022_2023"}


def test_fingerprints_depend_on_value_position_and_are_additive(spark):
    rows = [
        (1, "x", None, []),
        (2, None, "x", []),
        (3, None, None, ["x", None]),
        (4, None, None, [None, "x"]),
    ]
    df = spark.createDataFrame(rows, "n int, a string, b string, cells array<string>")
    row_fingerprints = [
        compute_fingerprints(df.where(F.col("n") == n).drop("n"), F.lit(0))[0]
        for n in range(1, 5)
    ]
    assert len(set(row_fingerprints)) == 4 and compute_fingerprints(
        df.drop("n"), F.lit(0)
    ) == {0: combine_fingerprints(row_fingerprints)}
