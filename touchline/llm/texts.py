"""Array-backed text buffers and vectorised tokenisation, so that tasks never loop over words in Python."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    lists,
    offsets_of,
    slices_by_size,
    ranges,
    rolling_hash,
    mix64,
)
from touchline.operators.frames import unique_column_name

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
ROW_BYTES = 128

_PADDING = bytes(16)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of the first matching pattern, or 0 for a separator."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NON_WHITESPACE_BYTES = build_byte_classes(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous byte buffer of concatenated texts, padded so that multi-byte reads stay in bounds."""

    padded: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(_PADDING, np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls.from_parts(
            [memoryview(data)[offsets[0] : offsets[-1]]], offsets - offsets[0]
        )

    @classmethod
    def from_parts(
        cls, parts: Iterable[bytes | memoryview], offsets: np.ndarray
    ) -> TextBuffer:
        """Concatenate `parts` into a buffer with text boundaries at `offsets`."""
        return cls(b"".join([*parts, _PADDING]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.padded[self.offsets[row] : self.offsets[row + 1]]

    def between(self, start: int, end: int) -> bytes:
        """Return the concatenated texts of the rows in [start, end)."""
        return self.padded[self.offsets[start] : self.offsets[end]]

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.padded, np.uint8, self.offsets[-1])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.padded)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBuffer(self.padded.lower(), self.offsets)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.padded.translate(table), np.uint8, self.offsets[-1])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def grams(self, width: int) -> np.ndarray:
        """Return a view of the byte n-gram (width 2, 4 or 8) at every position, as little-endian integers."""
        return np.ndarray(
            len(self.padded) - width + 1, f"<u{width}", self.padded, strides=(1,)
        )

    def read(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read the first eight bytes of each slice as a zero-padded little-endian integer."""
        return self.grams(8)[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return byte slices, which may overlap, as a binary column.

        Slices are built as Arrow binary views: the length, then up to 12 inline bytes or a 4-byte prefix and an offset.
        """
        sizes = ends - starts
        head = self.read(starts, sizes)
        tail = self.read(starts + 8, sizes - 8)
        views = np.empty((len(starts), 2), np.uint64)
        views[:, 0] = sizes.astype(np.uint64) | head << 32
        views[:, 1] = np.where(
            sizes <= 12, head >> 32 | tail << 32, starts.astype(np.uint64) << 32
        )
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.padded)]
        return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
            pa.large_binary()
        )


@dataclass(frozen=True)
class WordSequences:
    """Tokenised texts, stored as the byte range of each word and the word offset of each sequence."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: TextBuffer, byte_classes: bytes = NON_WHITESPACE_BYTES
    ) -> WordSequences:
        """Tokenise each text. A word is a maximal run of bytes of the same class (see `build_byte_classes`)."""
        class_ids = texts.translated(byte_classes)
        is_boundary = np.empty(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[bounds[:-1]] != 0)
        starts = bounds[word_runs]
        return cls(
            texts, starts, bounds[1:][word_runs], np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and full content, read in eight-byte chunks."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.texts.read(self.starts, sizes)
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word = np.repeat(long_words, extra_chunks)
        offset = 8 * ranges(1, extra_chunks)
        chunks = (
            self.texts.read(self.starts[word] + offset, sizes[word] - offset)
            - offset.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(mix64(chunks), offsets_of(extra_chunks)[:-1])
        )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of `width` words in each sequence."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word in each sliding window of `width` words."""
        return ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, width: int) -> np.ndarray:
        """Compute a 64-bit hash of each sliding window of `width` words."""
        return rolling_hash(self.hashes(), width)[self.window_starts(width)]

    def picked(self, selection: np.ndarray, counts: np.ndarray) -> WordSequences:
        """Group the selected words into new sequences with the lengths given by `counts`."""
        return WordSequences(
            self.texts, self.starts[selection], self.ends[selection], offsets_of(counts)
        )

    def single_spaced(self) -> WordSequences:
        """Return the same words with byte ranges that point into the single-spaced `joined` texts."""
        texts = self.joined()
        sizes = self.ends - self.starts
        spaced_offsets = offsets_of(sizes + 1)
        starts = spaced_offsets[:-1] + np.repeat(
            texts.offsets[:-1] - spaced_offsets[self.offsets[:-1]], self.counts
        )
        return WordSequences(texts, starts, starts + sizes, self.offsets)

    def joined(self) -> TextBuffer:
        """Join the words of each sequence with single spaces."""
        words = lists(self.offsets, self.texts.slices(self.starts, self.ends))
        return TextBuffer.of(pc.binary_join(words, pa.scalar(b" ", pa.large_binary())))


def iter_block_slices(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a text column into slices of at most `block_bytes`. An oversized text gets its own slice."""
    return slices_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + np.int64(ROW_BYTES),
        block_bytes,
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield a task's rows in size-bounded blocks, each paired with a buffer of its `text` column."""
    for batch in batches:
        for rows in iter_block_slices(batch["text"], block_bytes):
            yield batch[rows], TextBuffer.of(batch["text"][rows])


def map_texts(
    kernel: Callable[[TextBuffer], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    feeds_python: bool = False,
    text: Column | None = None,
) -> Column:
    """Apply `kernel` block by block to `text` (default: the `text` column), producing one value per row.

    Spark evaluates all such UDFs in a projection in one Python worker, and re-evaluates a UDF for each downstream
    Python UDF that uses its result. Set `feeds_python` to mark it non-deterministic and prevent that.
    """

    def apply_kernel(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(TextBuffer.of(column[rows]))
                for rows in iter_block_slices(column, block_bytes)
            ]
        )

    udf = F.arrow_udf(apply_kernel, return_type)
    text = F.col("text").cast("string") if text is None else text
    return (udf.asNondeterministic() if feeds_python else udf)(text)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and expand its fields into columns, replacing any with the same names."""
    temp_col = unique_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the `text` column, for use as a join key."""
    return F.unhex(F.md5(text_or_empty()))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
