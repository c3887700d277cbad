"""Compute fixed-size numeric summaries per group and apply them to each group's rows.

Ranges, moments and cluster centroids all use map-side aggregation: each task reduces its own rows to
a few arrays per group, and only those arrays are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.batches import (
    Columns,
    build_output_schema,
    split_by_key,
    to_batches,
    to_list_array,
    to_matrix,
)
from touchline.operators.frames import get_parallelism
from touchline.operators.tiles import UNBOUNDED_BLOCK_ROWS, Kernel, TileGrid
from touchline.session import materialise

Summarise = Callable[[pa.RecordBatch], Mapping[str, np.ndarray]]

CORES_PER_MERGE_TASK = 16
BLOCK_ROWS = 8192


def summarise_groups(
    df: DataFrame,
    on: Sequence[str],
    reducers: Mapping[str, np.ufunc],
    summarise: Summarise | None = None,
) -> DataFrame:
    """Aggregate to one row per group, with an array column for each name in `reducers`.

    `summarise` maps a batch of one group's rows to those arrays (omit it if the rows are already
    summaries), and `reducers` combine two arrays element-wise. On a cluster, partial summaries are
    merged by two-level tree aggregation so that no task receives all of a group's partials.
    """
    schema = build_output_schema(
        df, on, ", ".join(f"{name} array<double>" for name in reducers)
    )
    arrow_schema = to_arrow_schema(schema)

    def merge_summaries(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            name: reducer.reduce(to_matrix(batch[name]))
            for name, reducer in reducers.items()
        }

    def aggregate_partitions(input_df: DataFrame, aggregate: Summarise) -> DataFrame:
        def aggregate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            accumulators: dict[tuple, dict[str, np.ndarray]] = {}
            for key, group_batch in (
                group for batch in batches for group in split_by_key(batch, on)
            ):
                acc = accumulators.setdefault(key, {})
                for name, values in aggregate(group_batch).items():
                    values = np.asarray(values, np.float64).reshape(1, -1)
                    acc[name] = (
                        reducers[name](acc[name], values) if name in acc else values
                    )
            for key, acc in accumulators.items():
                arrays = {name: to_list_array(values) for name, values in acc.items()}
                yield {name: [value] for name, value in zip(on, key)} | arrays

        return input_df.mapInArrow(
            lambda batches: to_batches(aggregate_batches(batches), arrow_schema), schema
        )

    partials = aggregate_partitions(df, summarise or merge_summaries)
    num_branches = get_parallelism(df) // CORES_PER_MERGE_TASK
    if num_branches > 1:
        salted = partials.withColumn("_branch", F.spark_partition_id() % num_branches)
        partials = aggregate_partitions(
            salted.repartition(*on, "_branch"), merge_summaries
        )
    return aggregate_partitions(partials.repartition(*on), merge_summaries)


class GroupSummaries:
    """A few summary rows per group, such as ranges or centroids, needed to process every row of that group.

    Up to `max_broadcast_rows` summary rows are broadcast to avoid shuffling the data. Above that
    limit, data and summaries are co-located by a shuffle, with large groups split into blocks.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], max_broadcast_rows: int):
        self._on = list(on)
        spark = df.sparkSession
        table = df.limit(max_broadcast_rows + 1).toArrow()
        if table.num_rows <= max_broadcast_rows:
            self.frame = spark.createDataFrame(table, df.schema)
            self._broadcast = spark.sparkContext.broadcast(table.combine_chunks())
        else:
            self.frame = materialise(df)
            self._broadcast = None

    @property
    def are_broadcast(self) -> bool:
        return self._broadcast is not None

    def finder(self) -> Callable[[tuple], pa.RecordBatch | None]:
        """Return a function that looks up a group's summary rows by key inside a task. Requires `are_broadcast`."""
        on = self._on
        broadcast = self._broadcast
        by_key = {}

        def get_summary(key: tuple) -> pa.RecordBatch | None:
            if not by_key:
                by_key.update(
                    group
                    for batch in broadcast.value.to_batches()
                    for group in split_by_key(batch, on)
                )
            return by_key.get(key)

        return get_summary

    def apply(self, df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Run `kernel` on each batch of a group's rows with all its summary rows, skipping groups with no summary."""
        if not self.are_broadcast:
            return TileGrid(
                df, self.frame, self._on, BLOCK_ROWS, UNBOUNDED_BLOCK_ROWS
            ).map(kernel, schema)
        on = self._on
        get_summary = self.finder()
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for key, group_batch in (
                group for batch in batches for group in split_by_key(batch, on)
            ):
                if (summary := get_summary(key)) is not None:
                    yield from kernel(group_batch, summary)

        return df.mapInArrow(
            lambda batches: to_batches(apply_kernel(batches), arrow_schema), schema
        )
