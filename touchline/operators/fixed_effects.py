"""Least squares regression with a fixed effect (offset) per group, for any number of groups.

By the Frisch-Waugh-Lovell theorem, the shared weights equal those of a regression on group-demeaned values. The
within-group scatter is the total scatter minus the between-group scatter, and the size of both matrices depends only
on the number of features. Groups therefore need no dummy variables and are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import nested_literal
from touchline.operators.batches import finite_or_zero
from touchline.operators.moments import Moments, collect_moments, compute_group_moments
from touchline.session import run_concurrently, materialise

# A direction retaining less than this fraction of its scatter is collinear with the groups or other features.
ABSORPTION_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FixedEffectsModel:
    """Fitted model that predicts `intercept`, plus `weights` times the features, plus the `offset` of the row's `group`."""

    intercept: float
    weights: np.ndarray
    offsets: DataFrame


def fit_fixed_effects(
    examples: DataFrame,
    fit_intercept: bool = True,
    penalty: float = 0.0,
    shrinkage: float = 0.0,
) -> FixedEffectsModel | None:
    """Fit a model to rows of `group` and `vector` (the features followed by the label). Return None for empty input.

    Missing values are treated as 0, and rows with a null group get no offset. The fit minimises the mean squared error
    plus `penalty` times the squared weights of the standardised features. Each offset is shrunk as if its group had
    `shrinkage` extra rows with zero residual. If the solution is not unique, the offsets absorb as much as possible.
    """
    spark = examples.sparkSession
    moments, group_sums = run_concurrently(
        spark,
        lambda: _compute_global_moments(examples),
        lambda: materialise(_sum_by_group(examples)),
    )
    if moments is None:
        return None
    # The first component is the intercept term. After mean-centring, it is orthogonal to all the others.
    centre = np.append(0, moments.mean * fit_intercept)
    scatter = (
        moments.covariance
        if fit_intercept
        else moments.covariance + np.outer(moments.mean, moments.mean)
    )
    scatter = moments.count * np.pad(scatter, (1, 0))
    scatter[0, 0] = moments.count * fit_intercept

    def centre_and_scale(sums: np.ndarray) -> np.ndarray:
        return (sums - sums[:, :1] * centre) / np.sqrt(sums[:, :1] + shrinkage)

    between_moments = _compute_global_moments(group_sums, centre_and_scale)
    within_scatter = scatter - (
        0
        if between_moments is None
        else between_moments.products.reshape(scatter.shape)
    )
    solution = _solve_ridge(
        within_scatter, np.sqrt(np.maximum(np.diag(scatter)[:-1], 0)), penalty
    )
    solution[0] += centre[-1] - centre[:-1] @ solution

    residual_terms = F.zip_with(
        "vector",
        nested_literal([*(-solution).tolist(), 1.0], "array<double>"),
        lambda x, weight: x * weight,
    )
    offset = F.aggregate(residual_terms, F.lit(0.0), lambda acc, x: acc + x) / (
        F.get("vector", 0) + shrinkage
    )
    return FixedEffectsModel(
        float(solution[0]),
        solution[1:],
        group_sums.select("group", offset.alias("offset")),
    )


def _compute_global_moments(
    df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray] = finite_or_zero
) -> Moments | None:
    return collect_moments(
        compute_group_moments(df.withColumn("all", F.lit(0)), ["all"], preprocess),
        "all",
    ).get(0)


def _sum_by_group(examples: DataFrame) -> DataFrame:
    """Return one `vector` per group, holding its row count followed by its element-wise sums."""
    values = examples.where("group IS NOT NULL").selectExpr(
        "group", "posexplode(array_prepend(vector, 1D))"
    )
    sums = values.groupBy("group", "pos").agg(
        F.expr("sum(if(abs(col) < double('inf'), col, 0D)) AS total")
    )
    return sums.groupBy("group").agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS vector")
    )


def _solve_ridge(
    within_scatter: np.ndarray, scales: np.ndarray, penalty: float
) -> np.ndarray:
    """Return minimum-norm ridge weights predicting the last component from the rest. The first is not penalised."""
    active = np.flatnonzero(scales > 0)
    system = within_scatter[np.ix_(active, active)] / np.outer(
        scales[active], scales[active]
    ) + np.diag(penalty * (active > 0))
    eigvals, eigvecs = np.linalg.eigh(system)
    eigvals, eigvecs = (
        eigvals[eigvals > ABSORPTION_TOLERANCE],
        eigvecs[:, eigvals > ABSORPTION_TOLERANCE],
    )
    weights = np.zeros(len(scales))
    weights[active] = (
        eigvecs
        @ (eigvecs.T @ (within_scatter[active, -1] / scales[active]) / eigvals)
        / scales[active]
    )
    return weights
