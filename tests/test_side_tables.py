"""Tests for the auxiliary tables that jobs write in addition to their returned result."""

from __future__ import annotations

import numpy as np
from tests.comparing import assert_same_rows, collect_rows
from touchline.plans.features import compute_metric_benchmarks
from touchline.queries import crawl
from touchline.sources.stored_table import StoredTable


def test_links_to_fetch_contains_only_links_without_stored_page(spark, given, tmp_path):
    missing_links = collect_rows(
        crawl.league_club_links(spark, given.folder, tmp_path)
        .where("NOT is_stored")
        .drop("is_stored")
    )
    assert missing_links
    assert_same_rows(
        StoredTable(spark, tmp_path / "links_to_fetch").read(), missing_links
    )


def test_large_group_percentiles_stay_within_rank_error_bound(spark):
    num_rows = 2_000_000
    entries_df = spark.range(num_rows).selectExpr(
        "'2019_2020' AS season", "'MF' AS pos", f"id * 7919D % {num_rows} AS gls"
    )
    [benchmark] = compute_metric_benchmarks(entries_df).collect()
    assert benchmark.entries == num_rows
    assert all(
        abs(benchmark[f"p{percentile}"] / num_rows - percentile / 100) <= 0.005
        for percentile in (10, 50, 90, 99)
    )
