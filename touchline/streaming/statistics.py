"""Streaming jobs for raw statistics, handling new, late-arriving and revised stat lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.resolution import MarketNames
from touchline.plans.stat_lines import (
    PLAYER_SEASON_KEY,
    STANDARD_KIND,
    get_player_lines,
    get_rejected_lines,
    filter_valid_lines,
)
from touchline.plans.totals import exact_total, with_rates
from touchline.session import run_concurrently, materialise
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.lookups import CodeLists, RateRule, StatLayout
from touchline.streaming.job import StreamJob

RUNNING_TOTAL_COLUMNS = ("mins", "min_90", "gls", "ast")
RUNNING_RATE_RULES = (
    RateRule("gls_90", ["gls"], [], ["min_90"], 1),
    RateRule("ast_90", ["ast"], [], ["min_90"], 1),
)


def build_stat_lines_stream(
    stat_rows: DataFrame, layout: StatLayout, market_names: MarketNames, output_dir: str
) -> StreamJob:
    """Append cleaned stat lines to `live_stats` and invalid ones to its quarantine table. The stream is stateless."""
    spark = stat_rows.sparkSession
    partition_columns = ["season", "kind"]
    table = DeliveryTable(spark, f"{output_dir}/live_stats", partition_columns)
    quarantine = DeliveryTable(spark, f"{output_dir}/live_stats_quarantine", ["season"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: table.append(
                market_names.clean(
                    filter_valid_lines(batch_df, layout), spread_by=partition_columns
                ),
                batch_label,
            ),
            lambda: quarantine.append(
                get_rejected_lines(batch_df, layout), batch_label
            ),
        )

    return StreamJob(stat_rows, process_batch, table, has_state=False)


def build_player_totals_stream(
    stat_rows: DataFrame, layout: StatLayout, codes: CodeLists, output_dir: str
) -> StreamJob:
    """Upsert each player's totals across clubs into `player_totals`.

    Only the latest stat line per player and club, tracked in streaming state, is counted. Each player's row
    stores these as `club_lines`, so an update for one club only needs to read that row.
    """
    key_columns = list(PLAYER_SEASON_KEY)
    table = KeyedTable(
        stat_rows.sparkSession, f"{output_dir}/player_totals", key_columns, ["season"]
    )
    metrics_struct = F.struct(
        *[
            layout.cell(STANDARD_KIND, metric).alias(metric)
            for metric in RUNNING_TOTAL_COLUMNS
        ]
    )
    latest_df = (
        get_player_lines(stat_rows, layout, codes, STANDARD_KIND)
        .groupBy(*key_columns, "squad")
        .agg(F.max_by(metrics_struct, F.struct("loaded_at", "stat_id")).alias("cells"))
        .select(*key_columns, "squad", "cells.*")
    )

    def process_batch(changed: DataFrame, batch_label: str) -> None:
        table.upsert(
            materialise(_aggregate_totals(changed)), batch_label, combine=_upsert_totals
        )

    return StreamJob(latest_df, process_batch, table, "update")


def _aggregate_totals(club_lines: DataFrame) -> DataFrame:
    sum_exprs = [
        exact_total(F.col(metric)).alias(metric) for metric in RUNNING_TOTAL_COLUMNS
    ]
    club_lines_expr = F.collect_list(F.struct("squad", *RUNNING_TOTAL_COLUMNS)).alias(
        "club_lines"
    )
    totals_df = club_lines.groupBy(*PLAYER_SEASON_KEY).agg(
        F.expr("int(count(*)) AS clubs"), *sum_exprs, club_lines_expr
    )
    return with_rates(totals_df, RUNNING_RATE_RULES)


def _upsert_totals(stored: DataFrame, changed: DataFrame) -> DataFrame:
    old_lines_df, new_lines_df = (
        df.select(*PLAYER_SEASON_KEY, F.inline("club_lines"))
        for df in (stored, changed)
    )
    return _aggregate_totals(
        old_lines_df.join(
            new_lines_df, [*PLAYER_SEASON_KEY, "squad"], "anti"
        ).unionByName(new_lines_df)
    )
