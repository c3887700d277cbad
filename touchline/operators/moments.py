"""First and second moments of vectors, the sufficient statistics for linear models and PCA.

Per-group moments are computed in a single pass. They are additive, so fitting a model to any union
of groups, with any regularisation penalty, reduces to a small matrix problem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.batches import finite_or_zero, to_matrix
from touchline.operators.frames import collect_small
from touchline.operators.summaries import summarise_groups

MOMENT_REDUCERS = {
    "rows": np.add,
    "sums": np.add,
    "products": np.add,
    "lowest": np.minimum,
    "highest": np.maximum,
}
MAX_COLLECTED_GROUPS = 500

# Directions in which the standardised inputs vary less than this are treated as exact linear dependencies.
DEPENDENCE_TOLERANCE = 1e-11


def compute_group_moments(
    df: DataFrame,
    on: Sequence[str],
    preprocess: Callable[[np.ndarray], np.ndarray] = finite_or_zero,
) -> DataFrame:
    """Compute per-group moments of the `vector` column after applying `preprocess` to its values."""

    def summarise(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        values = preprocess(to_matrix(batch["vector"]))
        return {
            "rows": len(values),
            "sums": values.sum(axis=0),
            "products": values.T @ values,
            "lowest": values.min(axis=0),
            "highest": values.max(axis=0),
        }

    return summarise_groups(df.select(*on, "vector"), on, MOMENT_REDUCERS, summarise)


def collect_moments(moments: DataFrame, key: str) -> dict[str, Moments]:
    """Collect the moments of a small number of groups, such as seasons or roles, sorted by key."""
    rows = collect_small(moments, f"the moments per {key}", MAX_COLLECTED_GROUPS)
    return {row[key]: Moments.of(row) for row in sorted(rows, key=lambda row: row[key])}


@dataclass(frozen=True)
class Moments:
    """One group's row count, sums, flattened sums of products, and per-component minima and maxima."""

    rows: np.ndarray
    sums: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, Sequence[float]]) -> Moments:
        return cls(**{name: np.array(row[name]) for name in MOMENT_REDUCERS})

    @classmethod
    def union(cls, groups: Iterable[Moments]) -> Moments:
        groups = list(groups)
        return cls(
            **{
                name: reducer.reduce([getattr(g, name) for g in groups])
                for name, reducer in MOMENT_REDUCERS.items()
            }
        )

    @property
    def count(self) -> int:
        return int(self.rows[0])

    @property
    def mean(self) -> np.ndarray:
        return np.where(self.varies, self.sums / self.count, self.lowest)

    @property
    def varies(self) -> np.ndarray:
        return self.highest > self.lowest

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance, exactly 0 for constant components."""
        second_moment = self.products.reshape(len(self.sums), -1) / self.count
        return (second_moment - np.outer(self.mean, self.mean)) * np.outer(
            self.varies, self.varies
        )

    def regress_last(
        self, penalty: float = 0.0, fit_intercept: bool = True
    ) -> tuple[float, np.ndarray]:
        """Fit a ridge regression of the last component on the others and return the intercept and weights.

        Minimises the mean squared error plus `penalty` times the squared weights of the
        standardised inputs. Zero-variance inputs get weight 0 (without an intercept, only all-zero inputs do).
        """
        gram = (
            self.covariance
            if fit_intercept
            else self.covariance + np.outer(self.mean, self.mean)
        )
        active = np.flatnonzero(np.diag(gram)[:-1] > 0)
        scale = np.sqrt(np.diag(gram)[active])
        system = gram[np.ix_(active, active)] / np.outer(
            scale, scale
        ) + penalty * np.eye(len(active))
        weights = np.zeros(len(self.sums) - 1)
        weights[active] = (
            np.linalg.lstsq(system, gram[active, -1] / scale, DEPENDENCE_TOLERANCE)[0]
            / scale
        )
        return (
            float(self.mean[-1] - self.mean[:-1] @ weights) if fit_intercept else 0.0
        ), weights
