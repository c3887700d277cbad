"""Shuffle large numbers of small records as compressed batches, one per task buffer and bucket.

With one row per record, framing and row overhead would cost more than the record itself. Batches get smaller as the
bucket count grows with the corpus, so strings are compressed with a dictionary shared by both sides of the shuffle.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.arrays import offsets_of, run_start_mask, run_starts_and_lengths
from touchline.llm.texts import TextBuffer
from touchline.operators.frames import get_parallelism

PACKED_BATCH_SCHEMA = "bucket int, records binary, strings binary"
# Cap on shuffle partitions. With more buckets than this, a task processes several sequentially.
MAX_TASKS = 100_000

RECORD_LEVEL, STRING_LEVEL = 1, 3
DICTIONARY_BYTES = 128 << 10
# Maximum number of dictionary training samples, and maximum size of each in bytes.
EXAMPLES, EXAMPLE_BYTES = 20_000, 1024


def bucket_count(df: DataFrame, total_size: float, bucket_size: int) -> int:
    """Return the number of buckets needed for at most `bucket_size` per bucket and at least one bucket per core."""
    return max(get_parallelism(df), math.ceil(total_size / bucket_size))


def train_dictionary(samples_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary on the binary column `text`. Return empty bytes if there is too little data."""
    short_texts_df = (
        samples_df.select("text")
        .where(F.length("text") <= EXAMPLE_BYTES)
        .limit(EXAMPLES)
    )
    samples = short_texts_df.toArrow()["text"].to_pylist()
    if sum(map(len, samples)) < DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=6, level=STRING_LEVEL
    ).as_bytes()


def pack_by_bucket(
    buckets: np.ndarray,
    records: np.ndarray,
    strings: pa.Array | None = None,
    dictionary: bytes = b"",
) -> pa.RecordBatch:
    """Pack fixed-size records, and optionally a string for each, into one batch per bucket, preserving their order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, sizes = run_starts_and_lengths(run_start_mask(buckets[order]))
    offsets = offsets_of(sizes)
    packed_strings = [None] * len(starts)
    if strings is not None:
        packed_strings = _pack_strings(
            TextBuffer.of(strings.take(order)), offsets, dictionary
        )
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "records": pa.array(
                _pack_records(records.take(order), offsets), pa.binary()
            ),
            "strings": pa.array(packed_strings, pa.binary()),
        }
    )


def shuffle_by_bucket(packed_df: DataFrame, buckets: int) -> GroupedData:
    """Group packed batches by bucket, distributing the buckets evenly across partitions."""
    return packed_df.repartitionById(min(buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )


def unpack_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the `records` column of packed batches into a single structured array."""
    payloads = decompress_payloads(column)
    offsets = offsets_of(
        [len(payload) // dtype.itemsize for payload in payloads]
    ).tolist()
    records = np.empty(offsets[-1], dtype)
    for name, (field_type, field_offset) in dtype.fields.items():
        field = records[name]
        for payload, start, end in zip(payloads, offsets, offsets[1:]):
            field[start:end] = np.frombuffer(
                payload, field_type, end - start, (end - start) * field_offset
            )
    return records


def decompress_payloads(
    column: pa.Array | pa.ChunkedArray, dictionary: bytes = b""
) -> list[bytes]:
    """Decompress each value of a `records` or `strings` column, using the dictionary it was compressed with."""
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    return [decompress(value.as_buffer()) for value in column]


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each batch of records in a columnar layout, which compresses better than a row layout."""
    compress = zstandard.ZstdCompressor(RECORD_LEVEL).compress
    fields = [memoryview(records[name].copy()) for name in records.dtype.names]
    return [
        compress(b"".join([field[start:end] for field in fields]))
        for start, end in pairwise(offsets.tolist())
    ]


def _pack_strings(
    strings: TextBuffer, offsets: np.ndarray, dictionary: bytes
) -> list[bytes]:
    compress = zstandard.ZstdCompressor(
        STRING_LEVEL, zstandard.ZstdCompressionDict(dictionary)
    ).compress
    data = memoryview(strings.padded)
    return [
        compress(data[start:end])
        for start, end in pairwise(strings.offsets[offsets].tolist())
    ]
