"""Data quality reports on raw statistics, for review before building a season. All expect validated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.fields import (
    DECIMAL_TYPE,
    league,
    nation_token,
    number,
    player_name,
)
from touchline.functions.literals import map_lookup
from touchline.operators.frames import ensure_parallelism
from touchline.plans.stat_lines import (
    IDENTITY_COLUMNS,
    KEEPER_KIND,
    get_joined_metrics,
    get_shared_metrics,
)
from touchline.sources.lookups import StatLayout

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def profile_metrics(lines: DataFrame, layout: StatLayout) -> DataFrame:
    """Count numeric, blank and malformed cells per season, kind and metric, and compute the min, max and mean.

    Identical cells are aggregated first, so each distinct string is parsed only once.
    """
    value_counts = (
        ensure_parallelism(lines, "stat_id")
        .selectExpr("season", "kind", "posexplode(cells) AS (place, cell)")
        .groupBy("season", "kind", "place", "cell")
        .agg(F.count("*").alias("n"))
        .withColumn("value", number(F.col("cell"), DECIMAL_TYPE))
        .withColumn(
            "metric",
            F.get(map_lookup(layout.metrics_of, "kind", "array<string>"), "place"),
        )
    )
    return value_counts.groupBy("season", "kind", "metric").agg(
        F.expr("sum(if(value IS NOT NULL, n, 0)) AS numbers"),
        F.expr("sum(if(cell != '', 0, n)) AS blanks"),
        F.expr("sum(if(cell != '' AND value IS NULL, n, 0)) AS junk"),
        F.expr("double(min(value)) AS lowest"),
        F.expr("double(max(value)) AS highest"),
        F.expr("double(sum(value * n)) / sum(if(value IS NOT NULL, n, NULL)) AS mean"),
    )


def find_metric_conflicts(lines: DataFrame, layout: StatLayout) -> DataFrame:
    """Find player identities whose files disagree on a shared metric. Null counts as a distinct value."""
    shared_metrics = get_shared_metrics(layout)
    positions_by_kind = {
        kind: [
            {
                "kind_no": kind_index,
                "metric": metric,
                "place": layout.metrics_of[kind].index(metric),
            }
            for metric in metrics
            if metric in shared_metrics
        ]
        for kind_index, (kind, metrics) in enumerate(get_joined_metrics(layout).items())
    }
    metric_positions = map_lookup(
        positions_by_kind,
        "kind",
        "array<struct<kind_no: int, metric: string, place: int>>",
    )
    return (
        ensure_parallelism(lines, *IDENTITY_COLUMNS)
        .select("*", F.inline(metric_positions))
        .groupBy(
            *IDENTITY_COLUMNS,
            "metric",
            number(F.get("cells", "place"), DECIMAL_TYPE).alias("value"),
        )
        .agg(F.min("kind_no").alias("first_kind"), F.max("kind_no").alias("last_kind"))
        .groupBy(*IDENTITY_COLUMNS, "metric")
        .agg(
            F.expr("int(count(*)) AS versions"),
            F.expr("double(min(value)) AS lowest"),
            F.expr("double(max(value)) AS highest"),
            F.expr("bool_or(value IS NULL) AS has_null"),
            F.expr("min(first_kind) < max(last_kind) AS across_kinds"),
        )
        .where("across_kinds AND versions > 1")
        .drop("across_kinds")
    )


def find_kind_gaps(lines: DataFrame, layout: StatLayout) -> DataFrame:
    """Find player identities that are missing from, or duplicated in, any of their season's files."""
    count_exprs = F.array(*[F.count_if(F.col("kind") == kind) for kind in layout.kinds])
    kinds = F.lit(layout.kinds)
    line_counts = F.col("lines_of_kind")
    is_keeper = F.col("pos").startswith("GK")
    missing = F.filter(
        kinds,
        lambda kind, i: (line_counts[i] == 0) & ((kind != KEEPER_KIND) | is_keeper),
    )
    duplicated = F.filter(kinds, lambda kind, i: line_counts[i] > 1)
    return (
        lines.groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("stat_id").alias("stat_id"), count_exprs.alias("lines_of_kind"))
        .withColumns({"missing_kinds": missing, "repeated_kinds": duplicated})
        .where("size(missing_kinds) + size(repeated_kinds) > 0")
        .select(
            "stat_id", "season", "player", "squad", "missing_kinds", "repeated_kinds"
        )
    )


def build_team_lists(lines: DataFrame, market_rows: DataFrame) -> DataFrame:
    """List each source's club names per season and league. Lists of different sizes suggest missing data."""
    stat_clubs = lines.select(
        "season", league("comp").alias("comp"), F.col("squad").alias("stat_squad")
    )
    market_clubs = market_rows.selectExpr("season", "comp", "squad AS market_squad")
    return (
        stat_clubs.unionByName(market_clubs, allowMissingColumns=True)
        .distinct()
        .groupBy("season", "comp")
        .agg(
            F.expr("sort_array(collect_list(stat_squad)) AS stat_squads"),
            F.expr("sort_array(collect_list(market_squad)) AS market_squads"),
        )
        .withColumn("same_size", F.size("stat_squads") == F.size("market_squads"))
    )


def estimate_distinct_players(lines: DataFrame) -> DataFrame:
    """Estimate distinct players per season and league, with subtotals and a grand total (null means all).

    One HyperLogLog sketch is built per season and league, and the totals merge those sketches.
    """
    player_key = F.to_json(
        F.array(player_name("player"), nation_token("nation"), "born")
    )
    return (
        lines.groupBy("season", league("comp").alias("comp"))
        .agg(
            F.count("*").alias("stat_lines"),
            F.hll_sketch_agg(player_key, HLL_LG_CONFIG_K).alias("sketch"),
        )
        .cube("season", "comp")
        .agg(
            F.sum("stat_lines").alias("stat_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
    )
