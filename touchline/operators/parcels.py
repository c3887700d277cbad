"""Shuffle wide rows as compressed Arrow batches of a few hundred, which use far less disk than individual rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.batches import split_by_key
from touchline.session import limit_arrow_batches

PACKED_BATCH_ROWS = 256
PACK_BUFFER_ROWS = 4096


def pack_and_partition(
    df: DataFrame, partition_expr: Column, num_partitions: int
) -> DataFrame:
    """Pack rows into a binary `parcel` column, partitioned by `partition_expr` modulo `num_partitions`."""
    limit_arrow_batches(df.sparkSession)
    keyed_df = df.withColumn(
        "_part", F.pmod(partition_expr, F.lit(num_partitions)).cast("int")
    )
    return (
        keyed_df.mapInArrow(_packed, "part int, parcel binary")
        .repartitionById(num_partitions, "part")
        .select("parcel")
    )


def unpack_batches(payloads: pa.Array) -> Iterator[pa.RecordBatch]:
    """Deserialise each non-null payload into a record batch. Runs inside a task."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in payloads:
        if payload.is_valid:
            yield pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def repartition_packed(df: DataFrame, num_partitions: int, key: str) -> DataFrame:
    """Produce the same partitions as `df.repartition(num_partitions, key)` by shuffling packed batches."""

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            (
                unpacked
                for batch in batches
                for unpacked in unpack_batches(batch["parcel"])
            ),
            PACK_BUFFER_ROWS,
        )

    return pack_and_partition(df, F.hash(key), num_partitions).mapInArrow(
        unpack_partition, df.schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + batch.num_rows) >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        yield pa.concat_batches(buffer)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in coalesce_batches(batches, PACK_BUFFER_ROWS):
        partition_ids, payloads = [], []
        for (partition_id,), rows in split_by_key(batch, ["_part"]):
            rows = rows.drop_columns("_part")
            for start in range(0, rows.num_rows, PACKED_BATCH_ROWS):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), rows.schema, options=options
                ) as writer:
                    writer.write_batch(rows.slice(start, PACKED_BATCH_ROWS))
                partition_ids.append(partition_id)
                payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {
                "part": pa.array(partition_ids, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )
