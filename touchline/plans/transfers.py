"""Transfer ingestion, validation and analysis. Transfers are evaluated against the season that has just ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import season_ending_in
from touchline.functions.entries import STARTER_MATCH_THRESHOLD, is_starter
from touchline.operators.chains import follow_chains
from touchline.operators.joins import lookup_join
from touchline.session import materialise_as_table
from touchline.sources.csv_files import read_transfer_files
from touchline.sources.lookups import CodeLists
from touchline.sources.stored_table import StoredTable

BUYER_KEY = ["season", "squad_in"]
SIGNED_PLAYER_KEY = ["season", "player_in"]
NAME_NATION_KEY = ["season", "name", "nation_in"]


def with_season(transfers: DataFrame) -> DataFrame:
    """Add the `season` that ended in the summer of the transfer."""
    return transfers.withColumn("season", season_ending_in(F.col("transfer_year")))


def ingest_transfer_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load yearly transfer files into `loaded_transfers`, overwriting their year partitions, and return the table."""
    table = StoredTable(spark, f"{output_dir}/loaded_transfers", ["transfer_year"])
    table.replace_partitions(read_transfer_files(spark, input_dir))
    return table.read()


def aggregate_buyer_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate signings, fees, market values and distinct sellers by year and buying club."""
    return transfers.groupBy("transfer_year", "squad_in").agg(
        F.count("*").alias("signings"),
        F.count("fee").alias("with_fee"),
        F.sum("fee").alias("total_fee"),
        F.sum("market_value").alias("total_value"),
        F.count_distinct("squad_out").alias("sellers"),
    )


class KnownPlayers:
    """Validates transfers against entry counts per season, normalised name, nation and club.

    Entries are aggregated before the join, so common names do not cause row fan-out.
    """

    def __init__(self, entries: DataFrame, codes: CodeLists):
        self._codes = codes
        normalised = entries.select(
            "season",
            codes.folded("player").alias("name"),
            F.expr("nation AS nation_in"),
            "squad",
        )
        self._per_club = materialise_as_table(
            normalised.groupBy(*NAME_NATION_KEY, "squad").count()
        )

    def check(self, transfers: DataFrame) -> DataFrame:
        """Add a `verdict` and an `eligible` flag, which is true if both the buyer and the player can be identified.

        A player is identified if exactly one entry with the same name and nation was at the seller last
        season or, to allow for loans, exactly one was at any club other than the buyer.
        """
        clubs = self._per_club.selectExpr(
            "season", "squad AS squad_in", "true AS known_buyer"
        ).distinct()
        joined = lookup_join(
            with_season(transfers).withColumn("name", self._codes.folded("player_in")),
            clubs,
            BUYER_KEY,
        )
        joined = lookup_join(
            joined,
            self._per_club.groupBy(NAME_NATION_KEY).agg(
                F.sum("count").alias("namesakes")
            ),
            NAME_NATION_KEY,
        )
        for squad_col, count_col in {
            "squad_out": "at_seller",
            "squad_in": "at_buyer",
        }.items():
            joined = lookup_join(
                joined,
                self._per_club.toDF(*NAME_NATION_KEY, squad_col, count_col),
                [*NAME_NATION_KEY, squad_col],
            )
        verdict_sql = """
            CASE WHEN known_buyer IS NULL THEN 'unknown_buyer'
                 WHEN at_seller = 1 THEN 'at_seller'
                 WHEN elsewhere = 1 THEN 'elsewhere'
                 WHEN namesakes = 0 THEN 'unknown_player'
                 WHEN elsewhere = 0 THEN 'already_at_buyer'
                 ELSE 'ambiguous' END AS verdict"""
        return (
            joined.fillna(0, ["namesakes", "at_seller", "at_buyer"])
            .selectExpr("*", "namesakes - at_buyer AS elsewhere")
            .selectExpr(
                *transfers.columns, "namesakes", "at_seller", "elsewhere", verdict_sql
            )
            .selectExpr("*", "verdict IN ('at_seller', 'elsewhere') AS eligible")
        )


def check_backtest_coverage(
    transfers: DataFrame,
    entries: DataFrame,
    starter_threshold: float = STARTER_MATCH_THRESHOLD,
) -> DataFrame:
    """Report whether the backtest can score each transfer and, if not, the first check that fails."""
    seasons = entries.selectExpr("season", "true AS known_season").distinct()
    starter_counts = entries.groupBy("season", F.expr("squad AS squad_in")).agg(
        F.count_if(is_starter(starter_threshold)).alias("starters")
    )
    name_counts = entries.groupBy("season", F.expr("player AS player_in")).agg(
        F.count("*").alias("named"), F.count("market_value").alias("valued")
    )
    joined = lookup_join(
        lookup_join(
            lookup_join(with_season(transfers), seasons, ["season"]),
            starter_counts,
            BUYER_KEY,
        ),
        name_counts,
        SIGNED_PLAYER_KEY,
    )
    outcome_sql = """
        CASE WHEN known_season IS NULL THEN 'no_season'
             WHEN starters IS NULL THEN 'unknown_buyer'
             WHEN starters = 0 THEN 'no_starters'
             WHEN named IS NULL THEN 'unknown_signing'
             WHEN valued = 0 THEN 'unvalued_signing'
             ELSE 'scored' END AS outcome"""
    count_cols = ["starters", "named", "valued"]
    return joined.selectExpr(
        "transfer_id", "transfer_year", *count_cols, outcome_sql
    ).fillna(0, count_cols)


def compare_fees_to_predictions(
    transfers: DataFrame, scored_entries: DataFrame
) -> DataFrame:
    """Compare the fees each club paid in a summer with the `predicted_value` of the players it signed.

    Deals are deduplicated, then matched by player name to the entry with the lowest `entry_id` at the
    seller, falling back to the lowest at any club.
    """
    deals = with_season(
        transfers.where("squad_in IS NOT NULL AND fee > 0")
        .groupBy("transfer_year", "squad_in", "player_in", "squad_out")
        .agg(F.min_by("fee", "transfer_id").alias("fee"))
    )
    entries = scored_entries.withColumnsRenamed(
        {"player": "player_in", "squad": "squad_out"}
    )
    for prediction_col, join_key in {
        "at_seller": [*SIGNED_PLAYER_KEY, "squad_out"],
        "anywhere": SIGNED_PLAYER_KEY,
    }.items():
        deals = lookup_join(
            deals,
            entries.groupBy(join_key).agg(
                F.min_by("predicted_value", "entry_id").alias(prediction_col)
            ),
            join_key,
        )
    return (
        deals.where("anywhere IS NOT NULL")
        .withColumn("predicted", F.coalesce("at_seller", "anywhere"))
        .groupBy("transfer_year", "squad_in")
        .agg(
            F.count("*").alias("deals"),
            F.sum("fee").alias("total_fee"),
            F.sum("predicted").alias("total_predicted"),
            F.expr("try_divide(sum(fee), sum(predicted)) AS premium"),
            F.expr("count_if(fee > predicted) AS overpaid"),
        )
    )


def build_replacement_chains(transfers: DataFrame) -> DataFrame:
    """Build each transfer's chain by recursively following the seller's first signing in the same role and year."""
    partition_cols = ["transfer_year", "pos_in"]
    first_signings = transfers.groupBy(
        *partition_cols, F.expr("squad_in AS squad_out")
    ).agg(F.min("transfer_id").alias("successor"))
    nodes = lookup_join(
        transfers, first_signings, [*partition_cols, "squad_out"]
    ).selectExpr(
        *partition_cols, "transfer_id AS id", "successor", "nvl(fee, 0) AS weight"
    )
    return follow_chains(nodes, partition_cols).selectExpr(
        "id AS transfer_id",
        "length AS chain_length",
        "last_id",
        "closed",
        "weight AS total_fee",
    )
