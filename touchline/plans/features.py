"""Scaled feature vectors for comparing players, and summary statistics for the underlying metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions.entries import (
    metric_array,
    metric_names,
    fill_missing_sql,
    role,
)
from touchline.functions.literals import nested_literal
from touchline.operators.batches import (
    Columns,
    select_columns,
    finite_or_zero,
    build_output_schema,
    split_by_key,
    to_batches,
    to_list_array,
    to_matrix,
    to_binary_array,
    normalise_rows,
)
from touchline.operators.frames import get_parallelism, splits_per_core
from touchline.operators.summaries import GroupSummaries, summarise_groups
from touchline.operators.sweeps import Unpack, as_they_are
from touchline.session import (
    run_concurrently,
    limit_arrow_batches,
    materialise,
    materialise_as_table,
)
from touchline.sources.stored_table import StoredTable

RANGE_REDUCERS = {"lowest": np.minimum, "highest": np.maximum}

# One row of ranges per season and position is about 4 kB.
MAX_BROADCAST_RANGES = 10_000

# Scaling makes several copies of each batch, which should all fit in the CPU cache.
UNPACK_BATCH_ROWS = 512

BENCHMARK_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# A quantile sketch of this size is about 25 kB, and its rank error rarely exceeds 0.25%.
QUANTILE_SKETCH_SIZE = 1024


class FeatureSpace:
    """Per-season metric ranges of a player table, and the min-max scaled feature vectors derived from them.

    A vector holds the metrics, with missing values filled with 0, followed by a one-hot encoding of the season's
    positions (null first). Every component is scaled to [0, 1] within the season and is 0 if it is constant.

    `keep_cols` are passed through from the entries. Use `group_cols` to scale within groups other than seasons, and
    `inputs` to override the default of all metrics. Ranges are computed lazily, and are skipped
    for entries that already have a stored `features` column.
    """

    def __init__(
        self,
        entries: DataFrame,
        keep_cols: Sequence[Column | str] = (),
        group_cols: Sequence[str] = ("season",),
        inputs: Column | None = None,
        position_flags: bool = True,
    ):
        limit_arrow_batches(entries.sparkSession)
        self.by = list(group_cols)
        self._metrics = metric_names(entries)
        self._keys = [*group_cols, "pos"] if position_flags else self.by
        self._is_stored = (
            "features" in entries.columns
            and inputs is None
            and self._keys == ["season", "pos"]
        )
        if inputs is None:
            inputs = (
                F.col("features") if self._is_stored else metric_array(self._metrics)
            )
        keys = self.by if self._is_stored else self._keys
        self._packed = entries.select(
            "entry_id", *keys, *keep_cols, inputs.alias("inputs")
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The entries with their inputs packed into one array. Filter or join these to vectorise a subset.

        A small table may be a single row group, which one core would have to decode on every pass. Such a table is
        repartitioned and materialised so that it is decoded only once.
        """
        if self._is_stored:
            return materialise(self._packed)
        if splits_per_core(self._packed.select("entry_id")) > 1:
            return self._packed
        return materialise(
            self._packed.repartition(get_parallelism(self._packed), "entry_id")
        )

    @cached_property
    def ranges(self) -> GroupSummaries:
        """The minimum and maximum of each input per group and position."""
        ranges = summarise_groups(
            self.rows.select(*self._keys, "inputs"),
            self._keys,
            RANGE_REDUCERS,
            _compute_ranges,
        )
        return GroupSummaries(ranges, self.by, MAX_BROADCAST_RANGES)

    def prepare(self) -> None:
        """Eagerly compute the cached state shared by all vectors."""
        _ = self.rows if self._is_stored else self.ranges

    def unit_vectors(self, rows: DataFrame | None = None) -> DataFrame:
        """Return the rows with their `id` and an L2-normalised `vector`, so dot products are cosine similarities."""
        return self._scaled(
            rows,
            "vector binary",
            lambda scaled: {"vector": to_binary_array(normalise_rows(scaled))},
        )

    def all_unit_vectors(self) -> DataFrame:
        """Materialise all `unit_vectors` for callers that need nothing else. Stored features are not copied first."""
        return materialise(self.unit_vectors(self._packed if self._is_stored else None))

    def compact_vectors(self, rows: DataFrame | None = None) -> DataFrame:
        """Return materialised rows with their `id` and a `vector` that `unpack` converts to a unit vector.

        Unscaled metrics are mostly small integers and compress to a third of the size of their unit vector. Scaling
        is therefore deferred to the task that compares them, provided that the ranges are broadcast.
        """
        if not self._scales_late:
            return (
                self.all_unit_vectors()
                if rows is None
                else materialise(self.unit_vectors(rows))
            )
        is_materialised = rows is None and self.rows is not self._packed
        rows = (self.rows if rows is None else rows).withColumnRenamed("entry_id", "id")
        vector_cols = [name for name in rows.columns if name in ("inputs", "pos")]
        compact = rows.withColumn("vector", F.struct(vector_cols)).drop(*vector_cols)
        return compact if is_materialised else materialise_as_table(compact)

    @property
    def unpack(self) -> Unpack:
        """The function that a search applies to convert `compact_vectors` to unit vectors."""
        if not self._scales_late:
            return as_they_are
        group_cols = self.by
        get_ranges = self.ranges.finder()

        def with_unit_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
            ranges = get_ranges(tuple(batch[name][0].as_py() for name in group_cols))
            entries = pa.RecordBatch.from_struct_array(batch["vector"])
            vectors = np.empty(
                (batch.num_rows, scale_inputs(entries[:1], ranges).shape[1])
            )
            for start in range(0, batch.num_rows, UNPACK_BATCH_ROWS):
                row_slice = slice(start, start + UNPACK_BATCH_ROWS)
                vectors[row_slice] = normalise_rows(
                    scale_inputs(entries[row_slice], ranges)
                )
            return batch.drop_columns("vector").append_column(
                "vector", to_binary_array(vectors)
            )

        return with_unit_vectors

    def vectors(self) -> DataFrame:
        """Return the rows with their `id` and scaled `vector`."""
        return self._scaled(
            None, "vector binary", lambda scaled: {"vector": to_binary_array(scaled)}
        )

    def features(self) -> DataFrame:
        """Return the scaled vectors as plain arrays with their L2 norm, for use outside this library."""

        def to_feature_columns(scaled: np.ndarray) -> Columns:
            return {
                "features": to_list_array(scaled),
                "norm": np.linalg.norm(scaled, axis=1),
            }

        features_df = self._scaled(
            None, "features array<double>, norm double", to_feature_columns
        )
        return features_df.withColumnRenamed("id", "entry_id")

    def components(self) -> DataFrame:
        """Return each vector component's index (`place`), `name` and unscaled range per group."""
        metrics = _explode_metric_ranges(self.ranges.frame, self.by, self._metrics)
        positions = self.ranges.frame.groupBy(self.by).agg(
            F.expr("sort_array(collect_list(struct(pos))) AS seen")
        )
        flags = positions.selectExpr(
            "*", "posexplode(seen) AS (flag, position)"
        ).selectExpr(
            *self.by,
            f"{len(self._metrics)} + flag AS place",
            "nvl('pos=' || position.pos, 'no pos') AS name",
            "if(size(seen) = 1, 1D, 0D) AS lowest",
            "1D AS highest",
        )
        return metrics.withColumnRenamed("metric", "name").unionByName(flags)

    @property
    def _scales_late(self) -> bool:
        return not self._is_stored and self.ranges.are_broadcast

    def _scaled(
        self,
        rows: DataFrame | None,
        extra_schema: str,
        to_columns: Callable[[np.ndarray], Columns],
    ) -> DataFrame:
        rows = (self.rows if rows is None else rows).withColumnRenamed("entry_id", "id")
        keep_cols = [name for name in rows.columns if name not in ("inputs", "pos")]

        def scale_group(
            group: pa.RecordBatch, ranges: pa.RecordBatch
        ) -> Iterator[Columns]:
            yield select_columns(group, keep_cols) | to_columns(
                scale_inputs(group, ranges)
            )

        def convert_stored_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = (
                group
                for batch in batches
                for _, group in split_by_key(batch, ["season"])
            )
            return to_batches(
                (
                    select_columns(group, keep_cols)
                    | to_columns(to_matrix(group["inputs"]))
                    for group in groups
                ),
                arrow_schema,
            )

        schema = build_output_schema(rows, keep_cols, extra_schema)
        arrow_schema = to_arrow_schema(schema)
        return (
            rows.mapInArrow(convert_stored_features, schema)
            if self._is_stored
            else self.ranges.apply(rows, scale_group, schema)
        )


def compute_metric_ranges(entries: DataFrame) -> DataFrame:
    """Compute each metric's range and missing count per season. Missing values count as 0 in the range."""
    metrics = metric_names(entries)
    value_sql = fill_missing_sql("value")
    return (
        entries.select(
            "season", F.posexplode(metric_array(metrics)).alias("place", "value")
        )
        .groupBy("season", "place")
        .agg(
            F.expr(f"min({value_sql}) AS lowest"),
            F.expr(f"max({value_sql}) AS highest"),
            F.expr(f"count_if({fill_missing_sql('value', 'NULL')} IS NULL) AS missing"),
        )
        .withColumn("metric", F.get(nested_literal(metrics, "array<string>"), "place"))
        .selectExpr(
            "season",
            "metric",
            "lowest",
            "highest",
            "lowest = highest AS is_constant",
            "missing",
        )
    )


def _explode_metric_ranges(
    ranges: DataFrame, group_cols: Sequence[str], metrics: list[str]
) -> DataFrame:
    """Explode range arrays into one row per group and metric, with the metric's zero-based index as `place`."""
    return (
        ranges.selectExpr(
            *group_cols, "posexplode(arrays_zip(lowest, highest)) AS (place, range)"
        )
        .groupBy(*group_cols, "place")
        .agg(
            F.expr("min(range.lowest) AS lowest"),
            F.expr("max(range.highest) AS highest"),
        )
        .withColumn("metric", F.get(nested_literal(metrics, "array<string>"), "place"))
    )


def _compute_ranges(entries: pa.RecordBatch) -> dict[str, np.ndarray]:
    values = finite_or_zero(to_matrix(entries["inputs"]))
    return {"lowest": values.min(axis=0), "highest": values.max(axis=0)}


def scale_inputs(entries: pa.RecordBatch, ranges: pa.RecordBatch) -> np.ndarray:
    """Build min-max scaled vectors for a batch of `FeatureSpace.rows`, using the `ranges` of their group."""
    min_values = to_matrix(ranges["lowest"]).min(axis=0)
    span = to_matrix(ranges["highest"]).max(axis=0) - min_values
    scaled = (finite_or_zero(to_matrix(entries["inputs"])) - min_values) / np.where(
        span > 0, span, 1.0
    )
    if "pos" not in ranges.column_names:
        return scaled
    positions = ranges["pos"].sort(null_placement="at_start")
    one_hot = np.zeros((len(scaled), len(positions)))
    one_hot[
        np.arange(len(scaled)), pc.index_in(entries["pos"], positions).to_numpy()
    ] = (len(positions) > 1)
    return np.hstack([scaled, one_hot])


def store_features(entries: DataFrame, output_dir: str) -> DataFrame:
    """Write the `features` and `feature_layout` tables partitioned by season, and return `features`."""
    spark = entries.sparkSession
    space = FeatureSpace(entries)
    features_table = StoredTable(spark, f"{output_dir}/features", ["season"])
    layout_table = StoredTable(spark, f"{output_dir}/feature_layout", ["season"])
    vectors = space.features()
    layout = space.components()
    run_concurrently(
        spark,
        lambda: features_table.replace_partitions(vectors),
        lambda: layout_table.replace_partitions(layout),
    )
    return features_table.read()


def compute_metric_benchmarks(entries: DataFrame) -> DataFrame:
    """Compute approximate percentiles of every metric per season and role, ignoring missing values.

    Each task keeps one mergeable sketch per metric, so only sketches are shuffled, never values.
    """
    metrics = metric_names(entries)
    sketches = (
        f"kll_sketch_agg_double({fill_missing_sql(name, 'NULL')}, {QUANTILE_SKETCH_SIZE})"
        for name in metrics
    )
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {q}D) AS {name}"
        for name, q in BENCHMARK_QUANTILES.items()
    )
    return (
        entries.where("pos IS NOT NULL")
        .groupBy("season", role().alias("role"))
        .agg(F.expr(f"array({', '.join(sketches)}) AS sketches"))
        .selectExpr("season", "role", "posexplode(sketches) AS (place, sketch)")
        .withColumn("metric", F.get(nested_literal(metrics, "array<string>"), "place"))
        .withColumn("entries", F.kll_sketch_get_n_double("sketch"))
        .where("entries > 0")
        .selectExpr("season", "role", "metric", "entries", *quantiles)
    )
