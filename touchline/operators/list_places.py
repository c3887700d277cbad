"""Rank given candidates in their queries' similarity lists without materialising the lists.

A candidate's rank is one plus the number of candidates ranked above it, and these counts are additive
across tiles. In large groups, most less similar candidates are pruned without being scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scores import RANKING_SCALE
from touchline.operators.batches import Columns, build_output_schema, to_values
from touchline.operators.frames import max_group_size
from touchline.operators.joins import BROADCAST_ROWS, lookup_join, never_broadcast
from touchline.operators.sampling import uniform_hash
from touchline.operators.vector_search import (
    SearchSizes,
    scan_above_threshold,
    iter_similarity_chunks,
)
from touchline.session import materialise

TARGETS_PER_ROW = 256
SLICE_GROWTH_FACTOR = 16

# With at least this many targets, sorting a query's similarities once is cheaper than scanning them per target.
MIN_TARGETS_TO_SORT = 32


def compute_pair_ranks(
    pairs: DataFrame,
    vectors: DataFrame,
    on: Sequence[str],
    max_rank: int | None = None,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Return the 1-based rank (`place`) of each pair (`query_id`, `id`, `similarity`) among its group's `vectors`.

    If `max_rank` is set, only pairs ranked within it are returned. Candidates are then scanned in slices of
    increasing size, and a pair is dropped once `max_rank` candidates outrank it. Few pairs reach the large
    slices, so the cost per pair depends on `max_rank` and is nearly independent of the group size.
    """
    pair_counts = pairs.groupBy("query_id", "id").agg(
        F.max("similarity").alias("similarity")
    )
    pair_counts = pair_counts.withColumn("ahead", F.lit(0).cast("long"))
    for candidates in _iter_vector_slices(vectors, on, max_rank):
        pair_counts = materialise(pair_counts)
        queries = _with_targets(vectors, pair_counts)
        schema = build_output_schema(pair_counts, ["query_id", "id"], "ahead long")
        counts = scan_above_threshold(
            queries,
            candidates,
            on,
            F.array_min("targets.similarity"),
            _count_ahead,
            schema,
            sizes,
        )
        pair_counts = (
            pair_counts.unionByName(counts, allowMissingColumns=True)
            .groupBy("query_id", "id")
            .agg(F.max("similarity").alias("similarity"), F.sum("ahead").alias("ahead"))
        )
        if max_rank is not None:
            pair_counts = pair_counts.where(F.col("ahead") < max_rank)
    return pair_counts.selectExpr("query_id", "id", "ahead + 1 AS place")


def _iter_vector_slices(
    vectors: DataFrame, on: Sequence[str], max_rank: int | None
) -> Iterator[DataFrame]:
    """Yield disjoint slices that together cover all vectors."""
    if max_rank is None:
        yield vectors
        return
    id_hash = uniform_hash("id", "list places")
    start = 0.0
    end = SLICE_GROWTH_FACTOR * max(max_rank, 1) / max(max_group_size(vectors, on), 1)
    while start < 1:
        yield vectors.where((id_hash >= start) & (id_hash < end))
        start, end = end, end * SLICE_GROWTH_FACTOR


def _with_targets(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each query vector to an array of its target pairs, splitting large arrays across several rows.

    A small set of pairs is broadcast to avoid shuffling the vectors or materialising them again.
    """
    bucket_counts = pairs.groupBy("query_id").agg(
        F.ceil(F.count("*") / TARGETS_PER_ROW).alias("parts")
    )
    targets = (
        lookup_join(pairs, bucket_counts, ["query_id"])
        .groupBy("query_id", F.expr("pmod(xxhash64(id), parts) AS part"))
        .agg(F.expr("collect_list(struct(id, similarity)) AS targets"))
    )
    queries = vectors.withColumnRenamed("id", "query_id")
    if pairs.count() <= BROADCAST_ROWS:
        return queries.join(F.broadcast(materialise(targets)), "query_id")
    return materialise(targets.join(never_broadcast(queries), "query_id"))


def _count_ahead(queries: pa.RecordBatch, rivals: pa.RecordBatch) -> Iterator[Columns]:
    rivals = rivals.sort_by("id")
    candidate_ids = to_values(rivals["id"])
    for chunk, similarities in iter_similarity_chunks(queries, rivals):
        counts = to_values(chunk["targets"].value_lengths())
        ids, target_similarities = map(to_values, chunk["targets"].flatten().flatten())
        thresholds = np.rint(target_similarities * RANKING_SCALE)
        left, right = (
            candidate_ids.searchsorted(ids, side) for side in ("left", "right")
        )
        ahead = [
            _count_ahead_of_targets(
                row, thresholds[start:end], left[start:end], right[start:end]
            )
            for row, start, end in zip(
                similarities, np.cumsum(counts) - counts, np.cumsum(counts)
            )
        ]
        yield {
            "query_id": np.repeat(to_values(chunk["query_id"]), counts),
            "id": ids,
            "ahead": np.concatenate(ahead),
        }


def _count_ahead_of_targets(
    similarities: np.ndarray,
    thresholds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the candidates that outrank each target: those before index `left` that meet its threshold and those from
    index `right` on that exceed it. The target's own column, if in this tile, lies between the two and is excluded.
    """
    scores = np.rint(similarities * RANKING_SCALE)
    if len(thresholds) < MIN_TARGETS_TO_SORT:
        return np.array(
            [
                np.count_nonzero(scores[:lo] >= threshold)
                + np.count_nonzero(scores[hi:] > threshold)
                for threshold, lo, hi in zip(thresholds, left, right)
            ]
        )
    num_candidates = len(scores)
    sort_keys = scores * num_candidates - np.arange(num_candidates)
    target_keys = thresholds * num_candidates - left
    includes_self = (right > left) & (sort_keys[right - 1] > target_keys)
    return (
        num_candidates
        - np.sort(sort_keys).searchsorted(target_keys, "right")
        - includes_self
    )
