"""Count 64-bit keys across a table, with map-side aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import batch_by_size, run_start_mask
from touchline.llm.texts import TextBuffer, iter_text_blocks, text_or_empty

MAX_BUFFERED_KEYS = 2_000_000

PartialCounts = Iterator[tuple[np.ndarray, np.ndarray]]


def count_in_texts(
    docs: DataFrame, key_fn: Callable[[TextBuffer], np.ndarray]
) -> DataFrame:
    """Return the `count` of each `key` that `key_fn` extracts from the texts."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> PartialCounts:
        return (
            np.unique(key_fn(texts).view(np.int64), return_counts=True)
            for _, texts in iter_text_blocks(batches)
        )

    return sum_counts_by_key(docs.select(text_or_empty().alias("text")), count_keys)


def sum_counts_by_key(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], PartialCounts]
) -> DataFrame:
    """Return the total `count` per `key`, summing the partial counts that `count_fn` yields for each partition."""
    partial_counts = df.mapInArrow(
        lambda batches: combine_partial_counts(count_fn(batches)),
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def combine_partial_counts(partial_counts: PartialCounts) -> Iterator[pa.RecordBatch]:
    """Yield batches of `key` and `count`, pre-aggregated within a bounded buffer."""
    for buffered in batch_by_size(
        partial_counts, lambda pair: len(pair[0]), MAX_BUFFERED_KEYS
    ):
        keys, counts = map(np.concatenate, zip(*buffered))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(keys[order]))
        yield pa.record_batch(
            {
                "key": keys[order[starts]],
                "count": np.add.reduceat(counts[order], starts),
            }
        )


def frequent_from(counts: DataFrame, max_keys: int) -> int:
    """Return the smallest power-of-two `count` threshold that keeps at most `max_keys` rows, or 1 if all rows fit."""
    num_keys = 0
    for bit_length, num_rows in sorted(
        counts.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        num_keys += num_rows
        if num_keys > max_keys:
            return 1 << bit_length
    return 1
