"""Name resolution reports: match statistics per tier, and distinct names resolved to the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.spelling import block_ratio_column
from touchline.plans.player_names import SIMILAR_NAME_RATIO, TIERS


def build_tier_report(players: DataFrame) -> DataFrame:
    """Report match counts and name similarity per season and tier, including tiers with no matches."""
    tier_stats = (
        players.withColumn("ratio", block_ratio_column("player", "market_player"))
        .groupBy("season", F.col("tier").alias("found_by"))
        .agg(
            F.count("*").alias("names"),
            F.expr("count_if(player != market_player) AS renamed"),
            F.count_if(F.col("ratio") <= SIMILAR_NAME_RATIO).alias("doubtful"),
            F.avg("ratio").alias("mean_ratio"),
        )
    )
    return (
        tier_stats.withColumn("tier", F.explode(F.lit(list(TIERS))))
        .groupBy("season", "tier")
        .agg(
            F.expr("sum(if(found_by = tier, names, 0)) AS names"),
            F.expr("sum(if(found_by = tier, names, 0)) / sum(names) AS share"),
            F.expr("sum(if(found_by = tier, renamed, 0)) AS renamed"),
            F.expr("sum(if(found_by = tier, doubtful, 0)) AS doubtful"),
            F.expr("max(if(found_by = tier, mean_ratio, NULL)) AS mean_ratio"),
        )
    )


def find_name_collisions(clubs: DataFrame, players: DataFrame) -> DataFrame:
    """Find market names matched by multiple source names within a league (for clubs) or a club (for players)."""
    club_names = clubs.selectExpr(
        "'club' AS subject",
        "season",
        "comp AS block",
        "market_squad AS market_name",
        "squad AS source",
    )
    player_names = players.selectExpr(
        "'player' AS subject",
        "season",
        "squad AS block",
        "market_player AS market_name",
        "player AS source",
    )
    source_names = F.sort_array(F.collect_set("source"))
    return (
        club_names.unionByName(player_names)
        .groupBy("subject", "season", "block", "market_name")
        .agg(
            F.size(source_names).alias("source_count"),
            source_names.alias("source_names"),
        )
        .where("source_count > 1")
    )
