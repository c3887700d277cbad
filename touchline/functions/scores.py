"""Scoring functions for replacement players, and error metrics."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Scores = TypeVar("Scores", Column, np.ndarray)

# Compare scores at nine decimal places, so that floating-point noise does not affect the ranking.
RANKING_SCALE = 1e9

# A replacement counts as relevant if its success score exceeds this threshold.
RELEVANCE_THRESHOLD = 0.85


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of playing-style similarity and value for money in a replacement's success score."""

    similarity: float = 0.99
    valuation: float = 0.01

    def success(self, similarity: Scores, valuation: Scores) -> Scores:
        return self.similarity * similarity + self.valuation * valuation


def valuation(predicted_value: Column, market_value: Column) -> Column:
    """Score value for money: 1 if predicted value is at least market value, else the negative relative shortfall.

    A market value of 0 scores 1, and a null market value gives null.
    """
    value_ratio = F.when(market_value == 0, 1.0).otherwise(
        F.try_divide(predicted_value, market_value)
    )
    return (
        F.when(value_ratio >= 1, 1.0)
        .when(value_ratio < -1, -1.0)
        .otherwise(value_ratio - 1)
    )


def ranking_key(score: Column | str) -> Column:
    """Scale and round a score to the precision used for ranking."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * RANKING_SCALE)


def error_metrics(error: Column) -> list[Column]:
    """Return the `mae`, `mse` and `rmse` aggregates of an error column."""
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]
