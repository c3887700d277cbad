"""Cogroup two DataFrames into tiles of bounded size to handle skewed keys.

Searches compare every left row with the right rows that share its key. A group that is too large for
one task is split into blocks on both sides, and each pair of blocks forms a *tile* that can be processed
independently. Small groups fit in a single tile and are not replicated. A kernel processes one tile at
a time and emits only its results, so the row pairs are never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.literals import quoted
from touchline.operators.batches import Columns, to_batches, to_values
from touchline.operators.frames import get_parallelism
from touchline.operators.joins import lookup_join
from touchline.session import materialise_as_table

Kernel = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Columns]]
BulkKernel = Callable[[pa.RecordBatch, list[tuple[range, range]]], Iterable[Columns]]

# Maximum number of oversized groups (four numbers each) to broadcast. Above this, use a shuffle join.
MAX_BROADCAST_GROUPS = 200_000

# The task count is derived from the measured workload, because AQE only considers size in bytes.
MIN_BLOCKS_PER_TASK = 0.25
# Each task sorts all of its blocks, and a block of vectors takes tens of megabytes.
MAX_BLOCKS_PER_TASK = 8
MAX_TASKS = 200_000

# Block size for a side that must never be split.
UNBOUNDED_BLOCK_ROWS = 2**62


class TileGrid:
    """Plans the number of blocks per group on each side, using a single count by key.

    Rows are assigned to blocks by a hash of their columns, which must be unique within a side. Vectors
    and doubles are excluded from the hash, because a retried task might not reproduce them bit for bit.
    Null keys compare equal.

    The count also provides the number of left rows (`left_count`), the largest size reached by both
    sides of one group (`depth`), and whether any left row is replicated across tiles (`splits_right`).
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        left_block_rows: int,
        right_block_rows: int,
    ):
        self._left = left
        self._right = right
        self._on = list(on)
        self._group = f"shiftright(xxhash64({', '.join(map(quoted, on))}), 2) AS _group"
        sizes = self._measure(left_block_rows, right_block_rows)
        stats = sizes.limit(MAX_BROADCAST_GROUPS + 1).collect()
        if len(stats) <= MAX_BROADCAST_GROUPS:
            self._oversized = self._broadcast(
                [row for row in stats if row["_group"] is not None]
            )
        else:
            sizes = materialise_as_table(sizes)
            self._oversized = sizes.selectExpr(
                "_group", "_left_blocks", "_right_blocks", "_group AS _first_tile"
            )
            max_exprs = [F.max(name).alias(name) for name in ("_right_blocks", "depth")]
            stats = sizes.agg(
                *max_exprs,
                *[F.sum(name).alias(name) for name in ("left_count", "load")],
            ).collect()
        self.splits_right = any(row["_right_blocks"] > 1 for row in stats)
        self.left_count = sum(row["left_count"] for row in stats)
        self.depth = max((row["depth"] for row in stats), default=0)
        self._tasks = self._task_count(sum(row["load"] for row in stats))

    @property
    def is_split(self) -> bool:
        return self._oversized is not None

    def changed(
        self, transform: Callable[[DataFrame], DataFrame], work_fraction: float = 1.0
    ) -> TileGrid:
        """Return a copy of the grid with `transform` applied to both sides, without recounting.

        The transform must preserve keys and add no rows. `work_fraction` estimates how much of the work remains.
        """
        grid = copy(self)
        grid._left, grid._right, grid._tasks = (
            transform(self._left),
            transform(self._right),
            math.ceil(self._tasks * work_fraction),
        )
        return grid

    def map(self, kernel: Kernel, schema: StructType) -> DataFrame:
        """Run `kernel(left rows, right rows)` on every tile that has rows on both sides."""
        left_columns = self._left.columns
        right_columns = self._right.columns

        def process_tiles(
            batch: pa.RecordBatch, tiles: list[tuple[range, range]]
        ) -> Iterator[Columns]:
            left_batch = batch.select(left_columns)
            right_batch = batch.select(right_columns)
            for left, right in tiles:
                if left and right:
                    yield from kernel(
                        left_batch.slice(left.start, len(left)),
                        right_batch.slice(right.start, len(right)),
                    )

        return self.map_in_bulk(process_tiles, schema)

    def map_in_bulk(self, kernel: BulkKernel, schema: StructType) -> DataFrame:
        """Run `kernel(batch, tiles)` on batches of complete tiles, given as ranges of left and right rows.

        When most groups are tiny, this is many times faster than a cogroup, which has per-group overhead.
        """
        on = self._on
        arrow_schema = to_arrow_schema(schema)

        def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _align_batches_to_tiles(batches):
                yield from kernel(batch, _tile_ranges(batch, on))

        left, right = self._tiled_sides()
        return (
            left.withColumn("_is_right", F.lit(False))
            .unionByName(
                right.withColumn("_is_right", F.lit(True)), allowMissingColumns=True
            )
            .repartitionById(self._tasks, F.expr(f"int(pmod(_tile, {self._tasks}))"))
            .sortWithinPartitions("_tile", *on, "_is_right")
            .mapInArrow(
                lambda batches: to_batches(process_batches(batches), arrow_schema),
                schema,
            )
        )

    def join(self) -> DataFrame:
        """Inner join the two sides, distributing each oversized group across tasks by tile."""
        if not self.is_split:
            return self._left.join(self._right, self._on)
        tile_key = ["_tile", *self._on]
        left, right = (
            side.repartition(self._tasks, *tile_key) for side in self._tiled_sides()
        )
        return left.join(right.hint("merge"), tile_key).drop("_tile")

    def _measure(self, left_block_rows: int, right_block_rows: int) -> DataFrame:
        """Return one row of statistics per oversized group, plus one with a null `_group` for all other groups.

        `load` is the number of blocks to shuffle.
        """
        return (
            self._left.selectExpr(self._group, "1 AS l", "0 AS r")
            .union(self._right.selectExpr(self._group, "0 AS l", "1 AS r"))
            .groupBy("_group")
            .agg(F.expr("sum(l) AS l"), F.expr("sum(r) AS r"))
            .selectExpr(
                "*",
                f"greatest(1, ceil(l / {left_block_rows})) AS _left_blocks",
                f"greatest(1, ceil(r / {right_block_rows})) AS _right_blocks",
            )
            .withColumn(
                "_group", F.expr("if(_left_blocks * _right_blocks > 1, _group, NULL)")
            )
            .groupBy("_group", "_left_blocks", "_right_blocks")
            .agg(
                F.expr("sum(l) AS left_count"),
                F.expr("max(least(l, r)) AS depth"),
                F.expr(
                    f"sum(l / {left_block_rows} * _right_blocks + r / {right_block_rows} * _left_blocks) AS load"
                ),
            )
        )

    def _broadcast(self, oversized: list[Row]) -> DataFrame | None:
        """Broadcast the oversized groups, numbering their tiles consecutively to balance them across tasks."""
        if not oversized:
            return None
        names = ("_group", "_left_blocks", "_right_blocks")
        columns = {name: np.array([row[name] for row in oversized]) for name in names}
        tile_counts = columns["_left_blocks"] * columns["_right_blocks"]
        table = pa.table(
            columns | {"_first_tile": np.cumsum(tile_counts) - tile_counts}
        )
        return F.broadcast(self._left.sparkSession.createDataFrame(table).coalesce(1))

    def _task_count(self, load: float) -> int:
        cores = get_parallelism(self._left)
        waves = math.ceil(load / MAX_BLOCKS_PER_TASK / cores)
        return max(
            1, min(waves * cores, math.ceil(load / MIN_BLOCKS_PER_TASK), MAX_TASKS)
        )

    def _tiled_sides(self) -> tuple[DataFrame, DataFrame]:
        return (
            self._tiled(
                self._left,
                "_left_blocks",
                "_right_blocks",
                "_own * _right_blocks + _other",
            ),
            self._tiled(
                self._right,
                "_right_blocks",
                "_left_blocks",
                "_other * _right_blocks + _own",
            ),
        )

    def _tiled(
        self,
        df: DataFrame,
        own_blocks_col: str,
        other_blocks_col: str,
        tile_offset_expr: str,
    ) -> DataFrame:
        """Replicate each row once per block of the other side. Tile ids are consecutive within a group."""
        columns = [quoted(name) for name in df.columns]
        grouped = df.selectExpr("*", self._group)
        if not self.is_split:
            return grouped.withColumnRenamed("_group", "_tile")
        hash_columns = ", ".join(
            quoted(name)
            for name, data_type in df.dtypes
            if data_type not in ("binary", "double")
        )
        return (
            lookup_join(grouped, self._oversized, ["_group"])
            .fillna(1, ["_left_blocks", "_right_blocks"])
            .selectExpr(
                "*", f"pmod(xxhash64({hash_columns}), {own_blocks_col}) AS _own"
            )
            .selectExpr("*", f"explode(sequence(0, {other_blocks_col} - 1)) AS _other")
            .selectExpr(
                *columns, f"nvl(_first_tile, _group) + {tile_offset_expr} AS _tile"
            )
        )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by tile so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids = batch["_tile"].to_numpy()
        last_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_start or (pending and pending[-1]["_tile"][-1].as_py() != tile_ids[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def _tile_ranges(batch: pa.RecordBatch, on: Sequence[str]) -> list[tuple[range, range]]:
    """Return the row ranges of tiles with left rows. Tile ids are hashes and can collide, so keys are compared too."""
    is_start = np.arange(batch.num_rows) == 0
    for name in ["_tile", *on]:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], batch.num_rows)
    splits = ends - np.add.reduceat(to_values(batch["_is_right"]), starts)
    bounds = np.column_stack([starts, splits, ends])[starts < splits]
    return [
        (range(start, split), range(split, end))
        for start, split, end in bounds.tolist()
    ]
