"""Predict player values with a price model and compare them with market values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from touchline.functions.entries import (
    ROLES,
    is_starter,
    fill_missing_sql,
    role,
    role_flags,
)
from touchline.functions.literals import nested_literal, map_lookup, quoted
from touchline.functions.scores import error_metrics, ranking_key, valuation
from touchline.operators.frames import collect_small, collect_distinct_values
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.ranking import top_k_per_group

INTERCEPT = "intercept"
ROLE_TERM_PREFIX = "role="
LEAGUE_TERM_PREFIX = "comp="
BARGAINS_PER_LEAGUE = 10

# Pseudo-count: each league's offset is shrunk as if it had this many extra players with a zero residual.
LEAGUE_SHRINKAGE = 2

# Above this many terms, sum over arrays: compiling an inline expression would cost more than it saves.
MAX_INLINE_TERMS = 50

# About 10^13 euros.
MAX_LOG_VALUE = 30


class PriceModel(Protocol):
    """Interface that the recommender and the backtest use to predict player values."""

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        """Add `log_value`, the predicted log market value. Raises if an input column is missing."""


def validate_input_columns(
    entries: DataFrame, required_numeric_cols: list[str]
) -> None:
    """Check that a player table has the input columns that a price model requires."""
    numeric_cols = {
        field.name
        for field in entries.schema
        if isinstance(field.dataType, NumericType)
    }
    missing_cols = (set(required_numeric_cols) - numeric_cols) | (
        {"pos", "comp"} - set(entries.columns)
    )
    if missing_cols:
        raise ValueError(
            f"the player table lacks the price model's inputs {sorted(missing_cols)}"
        )


@dataclass(frozen=True)
class LinearPriceModel:
    """A linear price model, stored as a table of `term` and `weight`.

    A term is `intercept`, `role=X`, `comp=X` or the name of a numeric column. Missing numeric values are
    treated as 0.
    """

    weights: dict[str, float]

    @classmethod
    def of(cls, value_model: DataFrame) -> LinearPriceModel:
        return cls.checked(
            collect_small(value_model.select("term", "weight"), "value_model")
        )

    @classmethod
    def checked(
        cls, terms: Sequence[tuple[str | None, float | None]]
    ) -> LinearPriceModel:
        """Build a model, requiring unique non-null terms and finite weights to avoid corrupting every prediction."""
        if any(
            term is None or weight is None or not math.isfinite(weight)
            for term, weight in terms
        ):
            raise ValueError(
                "every row of a price model needs a term and a finite weight"
            )
        if len(dict(terms)) < len(terms):
            raise ValueError("a price model may list a term only once")
        return cls(dict(sorted(terms)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        terms = pa.table(
            {"term": list(self.weights), "weight": list(self.weights.values())}
        )
        return spark.createDataFrame(terms, "term string, weight double").coalesce(1)

    @property
    def columns(self) -> list[str]:
        return [
            term
            for term in self.weights
            if term != INTERCEPT
            and not term.startswith((ROLE_TERM_PREFIX, LEAGUE_TERM_PREFIX))
        ]

    def categories(self, prefix: str) -> dict[str, float]:
        """Return the role or league weights for `prefix`, sorted by category name."""
        terms = sorted(term for term in self.weights if term.startswith(prefix))
        return {term.removeprefix(prefix): self.weights[term] for term in terms}

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        validate_input_columns(entries, self.columns)
        log_value = self.weights.get(INTERCEPT, 0.0) + self._weighted_columns()
        for prefix, category in {
            ROLE_TERM_PREFIX: role(),
            LEAGUE_TERM_PREFIX: F.col("comp"),
        }.items():
            log_value += F.zeroifnull(
                map_lookup(self.categories(prefix), category, "double")
            )
        return entries.withColumn("log_value", log_value)

    def _weighted_columns(self) -> Column:
        weights = {name: f"{self.weights[name]!r}D" for name in self.columns}
        if len(weights) <= MAX_INLINE_TERMS:
            return F.expr(
                " + ".join(
                    f"{weight} * {fill_missing_sql(name)}"
                    for name, weight in weights.items()
                )
                or "0D"
            )
        arrays_sql = f"array({', '.join(map(quoted, weights))}), array({', '.join(weights.values())})"
        return F.expr(
            f"aggregate(zip_with({arrays_sql}, (x, w) -> w * {fill_missing_sql('x')}), 0D, (a, b) -> a + b)"
        )


@dataclass(frozen=True)
class BoundedModel:
    """Clips and rounds a trained model's predictions to keep them finite and reproducible across training runs.

    Predictions are rounded to 1e-6, well above the floating-point noise that summation order adds to a fit.
    """

    model: PriceModel

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        bounded = F.expr(f"round(least(greatest(log_value, 0), {MAX_LOG_VALUE}), 6)")
        return self.model.with_log_value(entries).withColumn("log_value", bounded)


class LeagueOffsetModel:
    """Adjusts predictions by league using a `comp`/`offset` table of any size. Unknown leagues get an offset of 0."""

    def __init__(self, model: PriceModel, offsets: DataFrame):
        self.model = model
        self._offsets = broadcast_if_small(
            offsets.selectExpr("comp", "offset AS _league_offset")
        )

    def with_log_value(self, entries: DataFrame) -> DataFrame:
        joined = lookup_join(
            self.model.with_log_value(entries), self._offsets, ["comp"]
        )
        return joined.withColumn(
            "log_value", F.expr("log_value + nvl(_league_offset, 0)")
        ).drop("_league_offset")


def compute_league_offsets(df: DataFrame, residual: Column) -> DataFrame:
    """Compute each league's `offset` as its mean `residual`, shrunk towards 0."""
    offset = F.sum(residual) / (F.count("*") + LEAGUE_SHRINKAGE)
    return df.where("comp IS NOT NULL").groupBy("comp").agg(offset.alias("offset"))


def with_league_adjusted_label(valued_entries: DataFrame) -> DataFrame:
    """Add `label`, the log market value minus the league offset, to train a model that gets offsets added later."""
    mean_log_value = valued_entries.agg(F.avg(F.ln("market_value"))).first()[0]
    if mean_log_value is None:
        raise ValueError("there are no entries with a market value to train on")
    offsets = compute_league_offsets(
        valued_entries, F.ln("market_value") - mean_log_value
    ).withColumnRenamed("offset", "label")
    joined = lookup_join(valued_entries, broadcast_if_small(offsets), ["comp"])
    return joined.withColumn("label", F.expr("ln(market_value) - nvl(label, 0)"))


def one_hot_encode(column: Column, categories: list[str]) -> Column:
    """Return an array with a 0/1 flag per category. Null and unknown values encode as all zeros."""
    return F.transform(
        nested_literal(categories, "array<string>"),
        lambda category: column.eqNullSafe(category).cast("int"),
    )


def with_valuation(entries: DataFrame, model: PriceModel) -> DataFrame:
    """Add `predicted_value` in euros, and `valuation` for entries that have a market value."""
    predicted = F.exp("log_value")
    valuation_cols = {
        "predicted_value": predicted,
        "valuation": valuation(predicted, F.col("market_value")),
    }
    return model.with_log_value(entries).withColumns(valuation_cols).drop("log_value")


def build_price_list(entries: DataFrame, model: PriceModel) -> DataFrame:
    """Return the player and price columns used in recommendations for every entry that has a market value."""
    scored = with_valuation(entries.where("market_value IS NOT NULL"), model)
    return scored.select(
        "entry_id",
        "season",
        "player",
        "squad",
        "market_value",
        "predicted_value",
        "valuation",
    )


def build_indicator_features(entries: DataFrame, model_leagues: DataFrame) -> DataFrame:
    """Encode the role and league of valued entries as a model's fixed indicator features, and decode the role back."""
    role_cols = {name: f"pos_{name.lower()}" for name in ROLES}
    role_indicators = [
        flag.alias(column) for flag, column in zip(role_flags(), role_cols.values())
    ]
    league_indicators = one_hot_encode(
        F.col("comp"), collect_distinct_values(model_leagues, "comp")
    )
    decoded = F.coalesce(
        *[F.when(F.col(column) == 1, name) for name, column in role_cols.items()],
        F.lit(""),
    )
    encoded = entries.where("market_value IS NOT NULL").select(
        "entry_id", *role_indicators, league_indicators.alias("comp_flags")
    )
    return encoded.withColumn("decoded_role", decoded)


def find_bargains(
    entries: DataFrame, model: PriceModel, top_k: int = BARGAINS_PER_LEAGUE
) -> DataFrame:
    """Return the most undervalued regular starters per season and league, by ratio of predicted to market value."""
    starters = with_valuation(
        entries.where("comp IS NOT NULL AND market_value > 0").where(is_starter()),
        model,
    )
    undervalued = starters.withColumn(
        "bargain", F.try_divide("predicted_value", "market_value")
    ).where("bargain >= 1")
    top_bargains = top_k_per_group(
        undervalued,
        ["season", "comp"],
        [ranking_key("bargain").desc(), "entry_id"],
        top_k,
    )
    return top_bargains.select(
        "season",
        "comp",
        "place",
        "entry_id",
        "player",
        "squad",
        "market_value",
        "predicted_value",
        "bargain",
    )


def with_log_error(entries: DataFrame, model: PriceModel) -> DataFrame:
    """Filter to entries with a positive market value and add `error`, the predicted minus the actual log value."""
    predictions = model.with_log_value(entries.where("market_value > 0"))
    return predictions.withColumn("error", F.col("log_value") - F.ln("market_value"))


def compute_errors_by_role(entries: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the model's error metrics on log value per season and role."""
    error = F.col("error")
    return (
        with_log_error(entries, model)
        .groupBy("season", role().alias("role"))
        .agg(
            F.count("*").alias("entries"),
            F.avg(error).alias("bias"),
            *error_metrics(error),
            F.count_if(error >= 0).alias("undervalued"),
        )
    )
