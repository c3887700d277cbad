"""Tests that jobs produce the same tables after interruptions, reruns and out-of-order input."""

from __future__ import annotations

import pytest

from tests.by_hand import crawl as crawl_by_hand
from tests.by_hand.names import clean_stats_job
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query
from tests.stopping import stopped_at
from touchline.plans.page_loading import CurrentSquads
from touchline.queries import crawl, market, statistics
from touchline.queries.sql import build_statement
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.tables import Tables


def test_club_page_ingestion_is_idempotent(spark, rough, tmp_path):
    with stopped_at("market_rows_loaded_pages"):
        crawl.market_rows_job(spark, rough.folder, tmp_path, seasons=["2024_2025"])
    assert {
        row["season"]
        for row in collect_rows(DeliveryTable(spark, tmp_path / "market_rows").read())
    } == {"2024_2025"}
    for _ in range(2):
        assert_same_rows(
            crawl.market_rows_job(spark, rough.folder, tmp_path),
            crawl_by_hand.market_rows_job(rough),
        )
    quarantine_df = DeliveryTable(spark, tmp_path / "market_rows_quarantine").read()
    assert_same_rows(quarantine_df, crawl_by_hand.club_page_rejects(rough))


def test_transfer_page_ingestion_is_idempotent(spark, rough, tmp_path):
    with stopped_at("transfers_quarantine"):
        crawl.transfer_rows_job(spark, rough.folder, tmp_path, years=[2018])
    assert_same_rows(
        crawl.transfer_rows_job(spark, rough.folder, tmp_path),
        crawl_by_hand.transfer_rows_job(rough),
    )
    reasons = {
        row["reason"]
        for row in collect_rows(
            DeliveryTable(spark, tmp_path / "transfers_quarantine").read()
        )
    }
    assert reasons >= {
        "no_html",
        "no_buyer",
        "incomplete",
        "bad_money",
        "unknown_buyer",
        "ambiguous",
    }


def test_current_squads_are_independent_of_batch_order(spark, rough, tmp_path):
    tables = Tables(spark, rough.folder)
    pages_df = tables["club_pages"]
    squads = CurrentSquads(spark, tmp_path / "squads", tables.codes)
    squads.merge(pages_df.where("page_id > 7"))
    rows_before = collect_rows(squads.read())
    with stopped_at("squads"):
        squads.merge(pages_df)
    assert_same_rows(
        CurrentSquads(spark, tmp_path / "squads", tables.codes).read(), rows_before
    )
    squads.merge(pages_df)
    assert_same_rows(squads.read(), crawl_by_hand.market_refetch_upsert(rough))


def test_replayed_squad_list_batch_is_not_appended_twice(spark, rough, tmp_path):
    for failure_point in ("season=2021_2022", "scraped-2023"):
        with stopped_at("market_files", holding=failure_point):
            market.market_files_append(spark, rough.folder, tmp_path)
    totals_df = market.market_files_append(spark, rough.folder, tmp_path)
    assert_same_rows(
        totals_df,
        run_duckdb_query(build_statement("market_files_append"), rough.folder),
    )
    headers = {path.read_text().partition("\n")[0] for path in tmp_path.rglob("*.csv")}
    assert headers == {"Comp,Squad,Number,Player,Pos,Age,Born,Nation,Value,LastClub"}


def test_clean_stats_retry_leaves_no_duplicates_for_plain_parquet_reader(
    spark, rough, tmp_path
):
    with stopped_at("cleaned/Shooting"):
        statistics.clean_stats_job(spark, rough.folder, tmp_path)
    expected = list(clean_stats_job(rough))
    assert_same_rows(
        statistics.clean_stats_job(spark, rough.folder, tmp_path), expected
    )
    for kind in ("Passing", "Shooting"):
        parquet_df = spark.read.parquet(f"{tmp_path}/cleaned/{kind}").select(
            "stat_id", "season", "min_90"
        )
        expected_for_kind = [
            (row["stat_id"], row["season"], row["cells"][0])
            for row in expected
            if row["kind"] == kind
        ]
        assert sorted(parquet_df.collect()) == sorted(expected_for_kind)
    rejected = run_duckdb_query(build_statement("stat_row_quarantine"), rough.folder)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(*rejected[0]), rejected
    )
