"""A block nested loop join that compares all row pairs within large groups, shuffling each side only once.

Tiling replicates a row for every block it is compared with, so its shuffle is quadratic in the group size. Here both
sides are hash-partitioned, and a Cartesian join pairs the partitions by rereading the same shuffle files. Each task
keeps one build-side (`held`) partition in memory and streams one probe-side (`passing`) partition block by block.
Rows are shuffled in packed batches of a few hundred.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.batches import Columns, split_by_key, to_batches
from touchline.operators.frames import get_parallelism, union_by_name
from touchline.operators.parcels import (
    coalesce_batches,
    pack_and_partition,
    unpack_batches,
)
from touchline.operators.tiles import Kernel

# Decodes a batch of one group's rows from its shuffle format into the format used for comparison.
Unpack = Callable[[pa.RecordBatch], pa.RecordBatch]

# Groups are hashed into slots, which are assigned round-robin to lanes. Only partitions in the same lane are joined.
SLOTS = 1024
MAX_LANES = 16

MIN_BUILD_ROWS = 2048

# Probe rows streamed per build row in a task. Keeps the output per build row small relative to the task's input.
PROBE_TO_BUILD_RATIO = 16


def as_they_are(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows unchanged. This is the identity `Unpack`."""
    return rows


class SweepProcessor(Protocol):
    """Holds a batch of one group's build rows and processes that group's probe blocks against it."""

    def meet(self, block: pa.RecordBatch) -> Iterable[Columns]:
        """Process the next probe block and return any results that are already final."""

    def finish(self) -> Iterable[Columns]:
        """Return the remaining results after the task's last probe block."""


@dataclass(frozen=True)
class StatelessProcessor:
    """A processor that runs a kernel on each probe block and keeps no state between blocks."""

    kernel: Kernel
    held: pa.RecordBatch

    def meet(self, block: pa.RecordBatch) -> Iterable[Columns]:
        return self.kernel(self.held, block)

    def finish(self) -> Iterable[Columns]:
        return ()


@dataclass(frozen=True)
class _Lane:
    slots: list[int]
    held_parts: int
    passing_parts: int


class Sweep:
    """A partitioning plan for both sides, sized by a single count over the join keys. Null keys match each other.

    Each task holds about `block_rows` build rows, partitioned by `partition_key`, and reads as many probe rows at a time.
    Probe rows are partitioned by `id`. `splits_passing` indicates whether any build row appears in several tasks, whose
    results must then be merged. Each lane scans both sides, so they should be materialised.
    """

    def __init__(
        self,
        build_df: DataFrame,
        probe_df: DataFrame,
        on: Sequence[str],
        block_rows: int,
        partition_key: str,
    ):
        self._held = build_df
        self._passing = probe_df
        self._on = list(on)
        self._block_rows = block_rows
        self._held_by = partition_key
        self._slot = F.pmod(F.xxhash64(*on), F.lit(SLOTS))
        self._lanes = self._measure()
        self.splits_passing = any(lane.passing_parts > 1 for lane in self._lanes)

    def map(
        self,
        make_processor: Callable[[pa.RecordBatch], SweepProcessor],
        schema: StructType,
        unpack: Unpack = as_they_are,
    ) -> DataFrame:
        """Run a processor from `make_processor` per group in each task. Every row pair is processed exactly once."""
        on = self._on
        block_rows = self._block_rows
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            packed_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_batches(
                _findings(packed_batches, on, block_rows, make_processor, unpack),
                arrow_schema,
            )

        return union_by_name(
            self._paired(lane).mapInArrow(process_partition, schema)
            for lane in self._lanes
        )

    def _measure(self) -> list[_Lane]:
        sides = (self._held, True), (self._passing, False)
        slots = (
            union_by_name(
                side.select(self._slot.alias("slot"), F.lit(is_build).alias("is_held"))
                for side, is_build in sides
            )
            .groupBy("slot")
            .agg(
                F.expr("count_if(is_held) AS held"),
                F.expr("count_if(NOT is_held) AS passing"),
            )
            .where("held > 0 AND passing > 0")
            .collect()
        )
        if not slots:
            return [_Lane([], 1, 1)]
        slots.sort(key=lambda slot: (-slot["passing"], slot["slot"]))
        rows_per_core = sum(slot["held"] for slot in slots) / get_parallelism(
            self._held
        )
        build_partition_rows = min(self._block_rows, max(rows_per_core, MIN_BUILD_ROWS))

        def plan_lane(lane_slots: list[Row]) -> _Lane:
            build_rows, probe_rows = (
                sum(slot[side] for slot in lane_slots) for side in ("held", "passing")
            )
            build_partitions = math.ceil(build_rows / build_partition_rows)
            probe_partition_rows = max(
                2 * self._block_rows,
                PROBE_TO_BUILD_RATIO * min(build_rows, self._block_rows),
            )
            return _Lane(
                [slot["slot"] for slot in lane_slots],
                build_partitions,
                math.ceil(probe_rows / probe_partition_rows),
            )

        num_lanes = min(
            len(slots),
            MAX_LANES,
            math.ceil(sum(slot["passing"] for slot in slots) / self._block_rows),
        )
        return [plan_lane(slots[offset::num_lanes]) for offset in range(num_lanes)]

    def _paired(self, lane: _Lane) -> DataFrame:
        """Return one partition per build/probe partition pair.

        Each packed batch appears once per pair, in the row that joins it to the other side's first batch.
        """
        build_df = self._parcels(
            self._held, lane, self._held_by, lane.held_parts, "held"
        )
        probe_df = self._parcels(
            self._passing, lane, "id", lane.passing_parts, "passing"
        )
        joined = probe_df.join(
            build_df.hint("shuffle_replicate_nl"), F.expr("first_held OR first_passing")
        )
        return joined.selectExpr(
            "if(first_passing, held, NULL) AS held",
            "if(first_held, passing, NULL) AS passing",
        )

    def _parcels(
        self,
        df: DataFrame,
        lane: _Lane,
        partition_key: str,
        num_partitions: int,
        name: str,
    ) -> DataFrame:
        packed = pack_and_partition(
            df.where(self._slot.isin(lane.slots)),
            F.xxhash64(partition_key),
            num_partitions,
        )
        is_first = F.monotonically_increasing_id() % 2**33 == 0
        return packed.select(
            F.col("parcel").alias(name), is_first.alias(f"first_{name}")
        )


def _findings(
    packed_batches: Iterable[pa.RecordBatch],
    on: Sequence[str],
    block_rows: int,
    make_processor: Callable[[pa.RecordBatch], SweepProcessor],
    unpack: Unpack,
) -> Iterator[Columns]:
    build_buffer: list[pa.RecordBatch] = []
    processors: dict[tuple, SweepProcessor] = {}

    def iter_probe_batches() -> Iterator[pa.RecordBatch]:
        """Yield probe batches, buffering the first until all build batches joined to it have been read."""
        probe_buffer: list[pa.RecordBatch] = []
        for batch in packed_batches:
            build_buffer.extend(unpack_batches(batch["held"]))
            probe_buffer.extend(unpack_batches(batch["passing"]))
            if build_buffer and processors:
                raise RuntimeError("the join gave held rows after others had passed")
            if batch["held"].null_count:
                yield from probe_buffer
                probe_buffer.clear()
        yield from probe_buffer

    for block in coalesce_batches(iter_probe_batches(), block_rows):
        if build_buffer:
            processors.update(
                (key, make_processor(unpack(rows)))
                for key, rows in split_by_key(pa.concat_batches(build_buffer), on)
            )
            build_buffer.clear()
        for key, rows in split_by_key(block, on):
            if key in processors:
                yield from processors[key].meet(unpack(rows))
    for processor in processors.values():
        yield from processor.finish()
