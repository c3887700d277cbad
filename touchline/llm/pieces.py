"""SentencePiece encoding and decoding using a lookup table of the corpus's distinct marked words.

Pieces never cross a marked word boundary, so a word has the same token ids wherever it occurs.

1. Each block of texts is dictionary-encoded into its distinct words and an index for every occurrence.
2. The distinct words are hash-partitioned into buckets. Each bucket holds one shard of the table: it segments a word
   the first time any block requests it, and returns token ids to each block in request order.
3. Each block collects its responses and joins the token ids back by index.

Requests are deduplicated within a block, so frequent words cause no skew. Only the model is broadcast. The shuffle
carries packed indices and distinct words instead of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.arrays import (
    batch_by_size,
    lists,
    offsets_of,
    run_start_mask,
    slices_by_size,
)
from touchline.llm.parcels import MAX_TASKS, bucket_count, decompress_payloads
from touchline.llm.piece_model import (
    PieceModel,
    concat_word_token_ids,
    split_marked_words,
)
from touchline.llm.texts import (
    BLOCK_BYTES,
    ROW_BYTES,
    TextBuffer,
    WordSequences,
    iter_block_slices,
    count_text_bytes,
    text_or_empty,
)
from touchline.operators.batches import build_output_schema

# Larger blocks request fewer words per byte, but a block uses about four times its size in memory.
TEXT_BLOCK_BYTES = 16 << 20
TEXT_BYTES_PER_BUCKET = 32 << 20
# With more buckets, a block's packed batches would be too small to compress.
MAX_BUCKETS = 4096
# A bucket's table is reset once its words exceed this many bytes, so a word may be segmented again.
TABLE_BYTES = 16 << 20
REQUEST_BATCH_BYTES = 4 << 20

# A packed batch holds the `sizes` and `content` of either words (a request) or their token ids (a response).
# Each block also has one metadata batch with its passthrough columns and each word's bucket and position.
# Only that batch has `rows` set, and its bucket forwards it unchanged.
PACKED_BATCH_SCHEMA = (
    "block long, bucket int, sizes binary, content binary, rows binary"
)
_PACKED_BATCH_ARROW_SCHEMA = pa.schema(
    {
        "block": "int64",
        "bucket": "int32",
        "sizes": "binary",
        "content": "binary",
        "rows": "binary",
    }
)


def encode(
    docs_df: DataFrame,
    model: PieceModel,
    add_special_tokens: bool = True,
    block_bytes: int = TEXT_BLOCK_BYTES,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Replace `text` with `token_ids`, matching the sentencepiece library on the whole text without sampling.

    A null or empty text yields only the BOS and EOS tokens, and invalid UTF-8 is treated as U+FFFD. Each input row
    produces one output row, so duplicate rows get the same ids and empty input gives empty output. Other columns pass
    through, and an existing `token_ids` is overwritten. `block_bytes` and `table_bytes` do not affect the result.
    """
    passthrough_df = docs_df.drop("text", "token_ids")
    aliases = [f"_{index}" for index in range(len(passthrough_df.columns))]
    input_df = docs_df.select(
        passthrough_df["*"], F.make_valid_utf8(text_or_empty())
    ).toDF(*aliases, "text")
    total_bytes = count_text_bytes(docs_df)
    buckets = min(
        bucket_count(docs_df, total_bytes, TEXT_BYTES_PER_BUCKET), MAX_BUCKETS
    )
    schema = build_output_schema(input_df, aliases, "token_ids array<int>")
    arrow_schema = to_arrow_schema(schema)
    special_ids = (model.begin_id, model.end_id) if add_special_tokens else None

    def reassemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reassemble_rows(
            pa.Table.from_batches(batches), arrow_schema, special_ids
        )

    # Sort deterministically so that a retried task builds the same blocks as the earlier attempt, whose requests
    # may already have been processed.
    sorted_df = input_df.sortWithinPartitions(
        F.xxhash64("text", F.to_json(F.struct(F.lit(0), *aliases)))
    )
    return (
        sorted_df.mapInArrow(
            partial(_build_encode_requests, buckets=buckets, block_bytes=block_bytes),
            PACKED_BATCH_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            lambda batches: _process_encode_requests(
                batches, WordTable(model, table_bytes)
            ),
            PACKED_BATCH_SCHEMA,
        )
        .repartition(
            min(bucket_count(docs_df, total_bytes, TEXT_BLOCK_BYTES), MAX_TASKS),
            "block",
        )
        .groupBy("block")
        .applyInArrow(reassemble_block, schema)
        .toDF(*passthrough_df.columns, "token_ids")
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`, matching the sentencepiece library.

    A null list decodes to an empty string. Null, out-of-vocabulary and control ids produce no text, and each invalid
    UTF-8 byte becomes U+FFFD. Rows are decoded independently, and empty input gives empty output.
    """

    def decode_batch(column: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(column).fill_null(0).to_numpy()
        blocks = slices_by_size(token_counts + 1, BLOCK_BYTES // 4)
        return pa.concat_arrays(
            [
                model.decode(column[rows].flatten(), token_counts[rows])
                for rows in blocks
            ]
        )

    return encoded_df.withColumn(
        "text", F.arrow_udf(decode_batch, "string")("token_ids")
    )


class WordTable:
    """A cache of token ids for the distinct words in one bucket."""

    def __init__(self, model: PieceModel, max_bytes: int = TABLE_BYTES):
        self._model, self._max_bytes = model, max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, segmenting only the words that are not cached."""
        num_cached = len(self._words) if self._words.nbytes <= self._max_bytes else 0
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        blocks = slices_by_size(
            pc.binary_length(new_words).to_numpy(), BLOCK_BYTES // 4
        )
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids[:num_cached],
                *(self._model.segment(new_words[rows]) for rows in blocks),
            ]
        )
        return self._ids.take(encoded.indices[num_cached:])


class _BlockChunk(NamedTuple):
    """A chunk of a block: its rows with each text replaced by a word count, its words and its original byte size."""

    rows: pa.RecordBatch
    words: pa.DictionaryArray
    size: int

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _BlockChunk:
        words, counts = split_marked_words(TextBuffer.of(batch["text"]))
        # Copy the columns, since a zero-copy slice would keep the whole batch of texts in memory.
        copied = [
            column.take(np.arange(batch.num_rows)) for column in batch.columns[:-1]
        ]
        return cls(
            pa.record_batch([*copied, counts], batch.schema.names),
            words,
            batch.nbytes + ROW_BYTES * len(counts),
        )


def _build_encode_requests(
    batches: Iterator[pa.RecordBatch], buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], min(block_bytes, BLOCK_BYTES))
    )
    partition_id = TaskContext.get().partitionId()
    for block_index, chunks in enumerate(
        batch_by_size(
            map(_BlockChunk.of, slices), lambda chunk: chunk.size, block_bytes
        )
    ):
        packed = _pack_block(
            chunks, buckets, own_bucket=(partition_id + block_index) % buckets
        )
        yield pa.record_batch(
            [
                [partition_id << 32 | block_index] * len(packed),
                *map(list, zip(*packed)),
            ],
            _PACKED_BATCH_ARROW_SCHEMA,
        )
    pa.default_memory_pool().release_unused()


def _pack_block(
    chunks: list[_BlockChunk], buckets: int, own_bucket: int
) -> list[tuple]:
    rows = _serialise_rows([chunk.rows for chunk in chunks])
    words = pa.concat_arrays([chunk.words for chunk in chunks])
    chunks.clear()
    indices = words.indices.to_numpy()
    frequencies = np.zeros(len(words.dictionary), np.int32)
    np.add.at(frequencies, indices, np.int32(1))
    bucket_ids = _concat_arrays(
        [
            _hash_words(words.dictionary[block]) % buckets
            for block in iter_block_slices(words.dictionary)
        ],
        np.uint16,
    )
    order = np.lexsort([-frequencies, bucket_ids])
    packed = [
        (
            own_bucket,
            _packed(bucket_ids[indices]),
            _packed(_places(bucket_ids, frequencies, order)[indices]),
            rows,
        )
    ]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(bucket_ids[order])), len(order)]
    ):
        request = TextBuffer.of(words.dictionary.take(order[start:end]))
        packed.append(
            (
                bucket_ids[order[start]],
                _packed(request.sizes),
                zstandard.compress(request.data, 1),
                None,
            )
        )
    return packed


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(words)
    return WordSequences(
        texts, texts.offsets[:-1], texts.offsets[1:], np.array([0, len(texts)])
    ).hashes()


def _process_encode_requests(
    batches: Iterator[pa.RecordBatch], word_table: WordTable
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(
        batches, lambda batch: batch.nbytes, REQUEST_BATCH_BYTES
    ):
        packed = pa.concat_batches(batch_group)
        yield packed.filter(packed["rows"].is_valid())
        requests = packed.filter(packed["rows"].is_null())
        sizes = _unpacked(requests["sizes"])
        ids = word_table.ids_of(
            TextBuffer.from_parts(
                decompress_payloads(requests["content"]),
                offsets_of(_concat_arrays(sizes)),
            ).column()
        )
        responses = [
            ids[start:end] for start, end in pairwise(offsets_of(list(map(len, sizes))))
        ]
        sizes = [_packed(response.value_lengths().to_numpy()) for response in responses]
        content = [_packed(response.flatten().to_numpy()) for response in responses]
        yield pa.record_batch(
            [requests["block"], requests["bucket"], sizes, content, requests["rows"]],
            _PACKED_BATCH_ARROW_SCHEMA,
        )


def _reassemble_rows(
    packed: pa.Table, schema: pa.Schema, special_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    metadata = packed.filter(packed["rows"].is_valid())
    responses = packed.filter(packed["rows"].is_null())
    sizes = _unpacked(responses["sizes"])
    word_token_ids = lists(
        offsets_of(_concat_arrays(sizes)),
        _concat_arrays(_unpacked(responses["content"])),
    )
    buckets = responses["bucket"].to_numpy()
    words_per_bucket = np.array(list(map(len, sizes)), np.int64)
    indices = _response_positions(
        *_unpacked(metadata["sizes"]),
        *_unpacked(metadata["content"]),
        buckets,
        words_per_bucket,
    )
    *passthrough_columns, word_counts = (
        pa.ipc.open_stream(metadata["rows"][0].as_buffer()).read_next_batch().columns
    )
    word_counts = word_counts.to_numpy()
    offsets = offsets_of(word_counts)
    for rows in slices_by_size(word_counts + 1, BLOCK_BYTES // 8):
        ids = concat_word_token_ids(
            word_token_ids,
            indices[offsets[rows.start] : offsets[rows.stop]],
            word_counts[rows],
        )
        yield pa.record_batch(
            [
                *(column[rows] for column in passthrough_columns),
                _add_special_tokens(ids, special_ids),
            ],
            schema,
        )


def _places(
    bucket_ids: np.ndarray, frequencies: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return each word's 1-based position in its bucket's request. Frequent words come first to improve compression.

    Words that occur only once come last, in text order. Their position is implicit, so they get 0.
    """
    positions = np.empty(len(order), np.int32)
    positions[order] = (
        np.arange(len(order))
        - np.searchsorted(bucket_ids[order], bucket_ids[order])
        + 1
    )
    return positions * (frequencies > 1)


def _response_positions(
    bucket_ids: np.ndarray,
    positions: np.ndarray,
    buckets: np.ndarray,
    words_per_bucket: np.ndarray,
) -> np.ndarray:
    """Map each word in a block to its index in the concatenated responses from `buckets`."""
    starts, ends = np.zeros((2, MAX_BUCKETS), np.int32)
    offsets = offsets_of(words_per_bucket)
    starts[buckets], ends[buckets] = offsets[:-1], offsets[1:]
    singletons = np.flatnonzero(positions == 0)
    singletons = singletons[np.argsort(bucket_ids[singletons], kind="stable")]
    positions += (starts - 1)[bucket_ids]
    remaining = np.searchsorted(
        bucket_ids[singletons], bucket_ids[singletons], "right"
    ) - np.arange(len(singletons))
    positions[singletons] = ends[bucket_ids[singletons]] - remaining
    return positions


def _add_special_tokens(ids: pa.Array, special_ids: tuple[int, int] | None) -> pa.Array:
    if special_ids is None:
        return ids
    offsets = ids.offsets.to_numpy()
    values = np.insert(
        ids.values.to_numpy(),
        np.repeat(offsets, 2)[1:-1],
        np.tile(special_ids, len(ids)),
    )
    return lists(offsets + 2 * np.arange(len(offsets)), values)


def _serialise_rows(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(pa.concat_batches(batches))
    return sink.getvalue().to_pybytes()


def _packed(values: np.ndarray) -> bytes:
    """Compress integers from 0 to 2^31 as a byte-width header followed by byte planes, least significant first."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = (
        (values >> 8 * byte_index).astype(np.uint8) for byte_index in range(width)
    )
    return zstandard.compress(b"".join([bytes([width]), *planes]), 1)


def _unpacked(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    def decode_integers(payload: bytes) -> np.ndarray:
        planes = np.frombuffer(payload, np.uint8, offset=1).reshape(payload[0], -1)
        value_bytes = np.zeros((planes.shape[1], 4), np.uint8)
        for byte_index, plane in enumerate(planes):
            value_bytes[:, byte_index] = plane
        return value_bytes.view("<i4").ravel()

    return list(map(decode_integers, decompress_payloads(column)))


def _concat_arrays(arrays: list[np.ndarray], dtype: type = np.int32) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
