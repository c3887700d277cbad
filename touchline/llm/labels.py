"""Fold assignment by document id and size-limited sampling of labelled training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.sampling import uniform_hash
from touchline.session import materialise


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Hash-sample up to `max_rows` distinct `doc_id`s with a boolean `label`, and mark the result for broadcast.

    Rows with a null id or label are ignored. A document labelled both 0 and 1 counts as 1.
    """
    valid = labels.select(
        "doc_id", (F.col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    sampled = valid.where(uniform_hash("doc_id", label_col) * valid.count() < max_rows)
    deduplicated = sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    return F.broadcast(
        materialise(
            deduplicated.orderBy(uniform_hash("doc_id", label_col), "doc_id").limit(
                max_rows
            )
        )
    )
