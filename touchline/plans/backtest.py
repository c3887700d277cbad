"""Backtest the recommender against historical transfers.

For each signing and each regular starter at the buying club, check whether the signing would have been
recommended as that starter's replacement. The ground truth is positive when both play the same role.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import season_before
from touchline.functions.entries import STARTER_MATCH_THRESHOLD, is_starter, role
from touchline.functions.scores import RELEVANCE_THRESHOLD, ScoreWeights
from touchline.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from touchline.operators.list_places import compute_pair_ranks
from touchline.operators.tiles import TileGrid
from touchline.plans import signing_search
from touchline.plans.features import FeatureSpace
from touchline.plans.transfers import with_season
from touchline.plans.valuation import PriceModel, with_valuation
from touchline.session import run_concurrently, materialise, materialise_as_table

PAIR_KEY = ["transfer_id", "starter_id"]
TEAM_KEY = ["season", "team"]
PAIR_BLOCK_ROWS = 1024

# Length of the recommendation lists when they are truncated.
EVALUATION_LIST_LENGTH = 3000


@dataclass(frozen=True)
class ScoringRules:
    """Scoring configuration for the backtest.

    If `list_length` is None, recommendation lists are not truncated. If `same_role` is set, a signing is paired
    only with starters in the same role.
    """

    blend: ScoreWeights = ScoreWeights()
    threshold: float = RELEVANCE_THRESHOLD
    starter_matches: float = STARTER_MATCH_THRESHOLD
    list_length: int | None = None
    prefer_seller: bool = True
    same_role: bool = False


class Backtest:
    """Prepares a player table and price model for evaluating any set of transfers.

    Pass `feature_space` to reuse one already built from the same entries.
    """

    def __init__(
        self,
        entries: DataFrame,
        model: PriceModel,
        rules: ScoringRules = ScoringRules(),
        feature_space: FeatureSpace | None = None,
    ):
        self.rules = rules
        self._space = feature_space or FeatureSpace(entries)
        valued_entries = with_valuation(entries, model).select(
            "entry_id",
            "season",
            "player",
            "pos",
            "squad",
            "comp",
            "market_value",
            "min_90",
            "valuation",
        )
        self.entries, _ = run_concurrently(
            entries.sparkSession,
            partial(materialise_as_table, valued_entries, ["season"]),
            self._space.prepare,
        )
        starters = self.entries.where(
            is_starter(rules.starter_matches) & F.isnotnull("squad")
        )
        self._starters = starters.withColumn("team", self._team("squad", role()))

    @classmethod
    def for_years(
        cls,
        years: Sequence[int],
        entries: DataFrame,
        model: PriceModel,
        rules: ScoringRules = ScoringRules(),
    ) -> Backtest:
        """Create a backtest for the given transfer years, reading only the seasons they need."""
        return cls(
            entries.where(F.col("season").isin(list(map(season_before, years)))),
            model,
            rules,
        )

    def trial(self, transfers: DataFrame) -> BacktestRun:
        """Load the vectors needed for `transfers` and plan the pairing of signings with starters."""
        transfers = with_season(transfers).withColumn(
            "team", self._team("squad_in", "pos_in")
        )
        starters = self._starters.withColumn("pos_out", role()).selectExpr(
            *TEAM_KEY,
            "entry_id AS starter_id",
            "player AS player_out",
            "pos_out",
            "comp",
        )
        pair_grid, search_grid = run_concurrently(
            transfers.sparkSession,
            lambda: TileGrid(
                transfers.where("team IS NOT NULL"),
                starters,
                TEAM_KEY,
                PAIR_BLOCK_ROWS,
                PAIR_BLOCK_ROWS,
            ),
            lambda: signing_search.meetings(self._seated(transfers)),
        )
        return BacktestRun(
            self, pair_grid, search_grid, transfers, starters.select(TEAM_KEY)
        )

    def with_places(self, pairs: DataFrame) -> DataFrame:
        """Add `signing_place`, the signing's rank among all entries in the season by similarity to the starter."""
        pairs, vectors = run_concurrently(
            pairs.sparkSession, lambda: materialise(pairs), lambda: self._vectors
        )
        matched = pairs.dropna(subset="signing_id").selectExpr(
            "starter_id AS query_id", "signing_id AS id", "similarity"
        )
        ranks = compute_pair_ranks(matched, vectors, ["season"]).toDF(
            "starter_id", "signing_id", "signing_place"
        )
        return lookup_join(pairs, never_broadcast(ranks), ["starter_id", "signing_id"])

    def on_their_lists(
        self, candidates: DataFrame, season: str | None = None
    ) -> DataFrame:
        """Keep the candidates ranked within their starter's recommendation list, adding the rank as `signing_place`.

        If all candidates belong to one season, pass `season` to exclude other seasons' vectors from the search.
        """
        spark = candidates.sparkSession
        candidates, vectors = run_concurrently(
            spark, partial(materialise, candidates), partial(self._vectors_of, season)
        )
        ranked_pairs = compute_pair_ranks(
            candidates, vectors, ["season"], self.rules.list_length
        )
        ranks = ranked_pairs.selectExpr("query_id", "id", "int(place) AS signing_place")
        return lookup_join(
            candidates, never_broadcast(ranks), ["query_id", "id"], "inner"
        )

    def _team(self, squad_col: str, role_col: Column | str) -> Column:
        """Build the join key between signings and starters. It is null if any component is null."""
        if self.rules.same_role:
            return F.concat(F.hex(role_col), F.lit(" "), squad_col)
        return F.col(squad_col)

    def _seated(self, transfers: DataFrame) -> DataFrame:
        with_seller = transfers.withColumn(
            "seller", F.when(F.lit(self.rules.prefer_seller), F.col("squad_out"))
        )
        assignments = signing_search.assign_search_groups(
            with_seller, self._starters, self.entries.where("market_value IS NOT NULL")
        )
        return materialise(
            self._space.unit_vectors(
                self._space.rows.join(broadcast_if_small(assignments), "entry_id")
            )
        )

    def _vectors_of(self, season: str | None) -> DataFrame:
        if season is None:
            return self._vectors
        return materialise(
            self._space.unit_vectors(self._space.rows.where(F.col("season") == season))
        )

    @cached_property
    def _vectors(self) -> DataFrame:
        return materialise(self._space.unit_vectors())


@dataclass(frozen=True)
class BacktestRun:
    """A set of transfers prepared for scoring, all at once or per season, with any valuations."""

    backtest: Backtest
    pairing: TileGrid
    meetings: TileGrid
    transfers: DataFrame
    teams: DataFrame
    season: str | None = None

    def of_season(self, season: str, work_fraction: float) -> BacktestRun:
        """Restrict the run to transfers evaluated on `season`, which make up about `work_fraction` of the work."""

        def filter_season(df: DataFrame) -> DataFrame:
            return df.where(F.col("season") == season)

        grids = (
            grid.changed(filter_season, work_fraction)
            for grid in (self.pairing, self.meetings)
        )
        return BacktestRun(
            self.backtest,
            *grids,
            filter_season(self.transfers),
            filter_season(self.teams),
            season,
        )

    def priced_by(self, prices: DataFrame) -> BacktestRun:
        """Return a run that takes each `entry_id`'s `valuation` from `prices` instead of the backtest's model."""
        valuations = broadcast_if_small(
            prices.selectExpr("entry_id AS id", "valuation")
        )
        search_grid = self.meetings.changed(
            lambda df: lookup_join(df.drop("valuation"), valuations, ["id"])
        )
        return replace(self, meetings=search_grid)

    def pairs(self) -> DataFrame:
        """Return one row per transfer and starter, with the ground truth (`relevant`) and the prediction.

        An unmatched signing has a null `signing_id` and a `pred_success` of 0.
        """
        rules = self.backtest.rules
        candidates = signing_search.find_top_candidates(
            self.meetings, rules.blend, for_cut_lists=rules.list_length is not None
        )
        if rules.list_length is not None:
            candidates = signing_search.select_best_candidates(
                self.backtest.on_their_lists(candidates, self.season)
            )
        signings = candidates.drop("merit").withColumnsRenamed(
            {"query_id": "starter_id", "id": "signing_id"}
        )
        success = F.coalesce(
            rules.blend.success(F.col("similarity"), F.col("valuation")), F.lit(0.0)
        )
        evaluation_columns = {
            "relevant": F.expr("(pos_out = pos_in) IS TRUE"),
            "pred_relevant": success > rules.threshold,
            "pred_success": success,
        }
        return (
            self.pairing.join()
            .join(never_broadcast(signings), PAIR_KEY, "left")
            .withColumns(evaluation_columns)
            .drop("team")
        )

    def results(self) -> DataFrame:
        """Return the `pairs`, plus one null-padded row for each transfer with no matching starters."""
        without_starters = lookup_join(
            self.transfers, self.teams.distinct(), TEAM_KEY, "anti"
        ).drop("team")
        return self.pairs().unionByName(without_starters, allowMissingColumns=True)
