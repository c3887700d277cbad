"""Infer a player's role from statistics alone, using linear discriminant analysis (LDA).

The classifier needs only each role's moments, so training takes one pass over the data, whereas logistic
regression would take dozens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import (
    ROLES,
    latest_season,
    metric_array,
    metric_names,
    role,
)
from touchline.operators.batches import (
    select_columns,
    finite_or_zero,
    build_output_schema,
    to_list_array,
    to_matrix,
)
from touchline.operators.frames import collect_small
from touchline.operators.moments import collect_moments, compute_group_moments
from touchline.sources.stored_table import StoredTable

# Added to the diagonal of the standardised covariance, since many metrics are sums of others and so are collinear.
SHRINKAGE = 1e-3


def impute_roles(entries: DataFrame, output_dir: str) -> DataFrame:
    """Predict roles for unlabelled entries and, to evaluate accuracy, for the entire latest season.

    The classifier is trained on the earlier seasons and stored as `role_classifier`.
    """
    is_latest = F.col("season") == latest_season(entries)
    table = StoredTable(entries.sparkSession, f"{output_dir}/role_classifier")
    table.replace(train_classifier(entries.where(~is_latest)))
    labelled = entries.withColumn("known_role", F.when(role().isin(*ROLES), role()))
    entries_to_score = labelled.where(is_latest | F.isnull("known_role"))
    return predict_roles(
        entries_to_score, table.read(), ["entry_id", "season", "known_role"]
    )


def train_classifier(entries: DataFrame) -> DataFrame:
    """Fit the classifier and return one row per observed role, with its `intercept`, `metrics` and `weights`."""
    metrics = metric_names(entries)
    examples = entries.select(
        role().alias("role"), metric_array(metrics).alias("vector")
    )
    role_moments = collect_moments(
        compute_group_moments(
            examples.where(F.col("role").isin(*ROLES)), ["role"], _compress_metric_scale
        ),
        "role",
    )
    if not role_moments:
        raise ValueError("there are no entries with a known role to train on")
    priors = np.array([moments.count for moments in role_moments.values()], float)
    priors /= priors.sum()
    means = np.array([moments.mean for moments in role_moments.values()])
    pooled_covariance = sum(
        prior * moments.covariance
        for prior, moments in zip(priors, role_moments.values())
    )
    variances = np.diag(pooled_covariance) + priors @ (means - priors @ means) ** 2
    weights = np.linalg.solve(
        pooled_covariance + np.diag(SHRINKAGE * np.maximum(variances, SHRINKAGE)),
        means.T,
    ).T
    classifier = {
        "role": list(role_moments),
        "intercept": np.log(priors) - 0.5 * np.einsum("ij,ij->i", weights, means),
        "metrics": [metrics] * len(role_moments),
        "weights": to_list_array(weights),
    }
    return entries.sparkSession.createDataFrame(pa.table(classifier)).coalesce(1)


def predict_roles(
    entries: DataFrame, classifier: DataFrame, keep_columns: list[str]
) -> DataFrame:
    """Return each entry's `keep_columns`, its `predicted_role`, and that role's probability as `confidence`."""
    model_rows = sorted(
        collect_small(classifier, "the role classifier", len(ROLES)),
        key=lambda row: row["role"],
    )
    roles, intercepts, weights = (
        np.array([row[name] for row in model_rows])
        for name in ("role", "intercept", "weights")
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                _compress_metric_scale(to_matrix(batch["vector"])) @ weights.T
                + intercepts
            )
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            predictions = {
                "predicted_role": roles[scores.argmax(axis=1)],
                "confidence": confidence.round(6),
            }
            yield pa.record_batch(select_columns(batch, keep_columns) | predictions)

    inputs = entries.select(
        *keep_columns, metric_array(model_rows[0]["metrics"]).alias("vector")
    )
    return inputs.mapInArrow(
        predict,
        build_output_schema(
            inputs, keep_columns, "predicted_role string, confidence double"
        ),
    )


def _compress_metric_scale(metrics: np.ndarray) -> np.ndarray:
    """Apply arcsinh. Totals grow with playing time, and a near-log scale turns their ratios into differences."""
    return np.arcsinh(finite_or_zero(metrics))
