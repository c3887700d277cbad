"""Exactly-once writes of streaming micro-batches to stored tables.

After a restart, Spark replays the unfinished batch with the same batch ID. Every write is labelled
with that ID, so tables that already contain the batch skip it. Append-only tables get one directory
per batch, and current-state tables are upserted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.session import materialise
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.stored_table import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, a handler called with each micro-batch and its label, and the target table."""

    stream: DataFrame
    handle: Callable[[DataFrame, str], None]
    table: DeliveryTable | StoredTable
    output_mode: str = "append"
    has_state: bool = True

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query at `trigger_interval` (e.g. `"30 seconds"`). If unset, process available data and stop."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.table.path}/_stream").start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the target table's contents."""
        self.start().awaitTermination()
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pass the micro-batch to the handler in the job's session, materialising it if stateful to compute it once.

        The stream's internal session may have adaptive query execution, and therefore skew handling,
        disabled. A union inherits the session of its left DataFrame.
        """
        empty_df = self.stream.sparkSession.createDataFrame([], batch_df.schema).limit(
            0
        )
        self.handle(
            empty_df.union(materialise(batch_df) if self.has_state else batch_df),
            f"batch-{batch_id}",
        )
