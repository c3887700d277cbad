"""Reconcile recorded transfers with the club changes observed between consecutive seasons.

The backtest uses transfers as its ground truth. A club change without a recorded transfer is missing from
the backtest, and a transfer without a club change may never have happened.

Players with the same name and duplicate entries are reduced to one row per club first, to avoid join fan-out.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import role
from touchline.operators.frames import collect_distinct_values
from touchline.operators.joins import lookup_join
from touchline.session import run_concurrently, materialise_as_table
from touchline.sources.lookups import CodeLists
from touchline.sources.stored_table import StoredTable

PLAYER_KEY = ["transfer_year", "player", "nation", "born"]
SIGNING_KEY = ["transfer_year", "player", "nation", "squad_in"]
REPORT_COLUMNS = [
    *SIGNING_KEY,
    "entry_id",
    "squad_out",
    "transfer_id",
    "records",
    "outcome",
]


def detect_club_changes(entries: DataFrame, codes: CodeLists) -> DataFrame:
    """Return one row per `SIGNING_KEY` where the player appeared in the previous season, but not at that club.

    Players are identified by normalised name, nation and birth year. `entry_id` is the first matching entry.
    `squad_out`, the spelling of `player_in` and `market_value` come from their first entry in the previous season.
    """
    valid_entries = entries.dropna(subset=["nation", "born", "squad"]).select(
        *(
            _season_start_year().alias("transfer_year"),
            codes.folded("player").alias("player"),
            "nation",
            "born",
        ),
        F.col("squad").alias("squad_in"),
        F.struct(
            "entry_id", "squad", "player", "market_value", role().alias("role")
        ).alias("first"),
    )
    player_clubs = (
        valid_entries.where("transfer_year IS NOT NULL")
        .groupBy(*PLAYER_KEY, "squad_in")
        .agg(F.min("first").alias("first"))
    )
    player_clubs = materialise_as_table(player_clubs)
    previous_clubs = player_clubs.withColumn(
        "transfer_year", F.col("transfer_year") + 1
    )
    current_clubs = player_clubs.where("transfer_year BETWEEN 1000 AND 9999")
    new_clubs = lookup_join(
        current_clubs, previous_clubs.drop("first"), [*PLAYER_KEY, "squad_in"], "anti"
    )
    club_changes = lookup_join(
        new_clubs,
        previous_clubs.groupBy(PLAYER_KEY).agg(F.min("first").alias("before")),
        PLAYER_KEY,
        "inner",
    )
    return (
        club_changes.groupBy(SIGNING_KEY)
        .agg(F.min(F.struct("first", "before")).alias("move"))
        .selectExpr(
            *(*SIGNING_KEY, "move.first.entry_id", "move.first.role AS pos_in"),
            *(
                "move.before.squad AS squad_out",
                "move.before.player AS player_in",
                "move.before.market_value",
            ),
        )
    )


def reconcile_transfers(
    club_changes: DataFrame, transfers: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return one row per `SIGNING_KEY` in either input, with its first `transfer_id`, `records` count and `outcome`."""
    valid_transfers = transfers.where(_reason_to_ignore().isNull()).withColumns(
        {"player": codes.folded("player_in"), "nation": F.col("nation_in")}
    )
    by_seller = valid_transfers.groupBy(
        *SIGNING_KEY, F.col("squad_out").alias("seller")
    ).agg(F.min("transfer_id").alias("transfer_id"), F.count("*").alias("records"))
    recorded = (
        lookup_join(
            by_seller, club_changes.select(*SIGNING_KEY, "squad_out"), SIGNING_KEY
        )
        .groupBy(SIGNING_KEY)
        .agg(
            F.min("transfer_id").alias("transfer_id"),
            F.sum("records").alias("records"),
            F.expr("bool_or(seller = squad_out) AS names_the_seller"),
        )
    )
    outcome_expr = """
        CASE WHEN entry_id IS NULL THEN 'unseen'
             WHEN transfer_id IS NULL THEN 'unrecorded'
             WHEN names_the_seller THEN 'confirmed'
             ELSE 'other_seller' END"""
    return (
        club_changes.join(recorded, SIGNING_KEY, "full")
        .withColumn("outcome", F.expr(outcome_expr))
        .fillna(0, ["records"])
    )


def store_reconciliation(
    entries: DataFrame, transfers: DataFrame, codes: CodeLists, output_dir: str
) -> DataFrame:
    """Reconcile each input year and overwrite its partition in `unrecorded_transfers` and `ignored_transfers`.

    `unrecorded_transfers` can be used in place of the `transfers` table. Player names use the previous season's
    spelling, because the backtest looks them up there. Each row uses its `entry_id` as the `transfer_id`, has a
    null fee and is dated 1 July.
    """
    spark = entries.sparkSession
    years_df = entries.select(_season_start_year().alias("transfer_year")).union(
        transfers.select("transfer_year")
    )
    years, reconciled = run_concurrently(
        spark,
        lambda: collect_distinct_values(years_df, "transfer_year"),
        lambda: materialise_as_table(
            reconcile_transfers(
                materialise_as_table(detect_club_changes(entries, codes)),
                transfers,
                codes,
            )
        ),
    )
    unrecorded = reconciled.where("outcome = 'unrecorded'").selectExpr(
        *(
            "entry_id AS transfer_id",
            "transfer_year",
            "squad_in",
            "player_in",
            "nation AS nation_in",
            "pos_in",
        ),
        *("market_value", "squad_out", "bigint(NULL) AS fee"),
        "make_timestamp(transfer_year, 7, 1, 0, 0, 0, 'UTC') AS scraped_at",
    )
    ignored = transfers.withColumn("reason", _reason_to_ignore()).where(
        "reason IS NOT NULL"
    )

    def write_table(name: str, df: DataFrame) -> None:
        StoredTable(
            spark, f"{output_dir}/{name}", ["transfer_year"]
        ).replace_partitions(df, covering=years)

    outputs = {"unrecorded_transfers": unrecorded, "ignored_transfers": ignored}
    run_concurrently(
        spark, *[partial(write_table, name, df) for name, df in outputs.items()]
    )
    return reconciled.select(REPORT_COLUMNS)


def _season_start_year() -> Column:
    """Return the season's start year, or null if the season is not formatted as two consecutive years."""
    year = F.expr("try_cast(regexp_extract(season, '^([0-9]{1,4})_', 1) AS int)")
    return F.when(F.col("season") == F.concat_ws("_", year, year + 1), year)


def _reason_to_ignore() -> Column:
    reasons = {
        "player_in": "no_player",
        "nation_in": "no_nation",
        "squad_in": "no_buyer",
    }
    return F.coalesce(
        *[F.when(F.isnull(column), reason) for column, reason in reasons.items()]
    )
