"""Exact substring deduplication using super-k-mer partitioning.

Follows disk-based k-mer counters (Deorowicz et al., "KMC 2", 2015), with words in place of bases. A window's
minimiser is its short word n-gram with the lowest hash, so identical windows have identical minimisers.
Consecutive windows with the same minimiser form a super-k-mer, here called a segment, which is shuffled to the
minimiser's bucket as one packed string. This shuffles the corpus about three times instead of once per word in a
window. Within each bucket, windows are sorted by hash and matches are verified byte for byte.

Two measures keep buckets small under skew. First, segments are deduplicated both before and after the shuffle.
Second, windows with a hot minimiser fall back to a longer one; if that is also hot, they are partitioned
individually by their own hash. As in a range partitioner, the partitioning is planned from a sample. It only
determines the bucket in which a window is compared: every window is still compared, so the result is unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import parcels
from touchline.llm.arrays import (
    batch_by_size,
    offsets_of,
    run_start_mask,
    segment_ids,
    slices_by_size,
    ranges,
    rolling_hash,
    rolling_min,
    run_starts_and_lengths,
    to_struct_array,
    sums,
)
from touchline.llm.texts import (
    TextBuffer,
    WordSequences,
    iter_block_slices,
    iter_text_blocks,
    text_or_empty,
)
from touchline.operators.frames import max_group_size
from touchline.operators.joins import BROADCAST_ROWS, never_broadcast
from touchline.session import materialise_as_table

WINDOW_WORDS = 20
# Minimiser widths in words, in fallback order.
MINIMISER_WORDS = (4, 10)
# Target uncompressed segment bytes per bucket and per map-side buffer.
BUCKET_BYTES = 24 << 20
MAX_SEGMENT_WINDOWS = 256
SAMPLES_PER_BUCKET = 256
# Maximum number of hot minimisers per width (8 bytes each) sent to the tasks; the heaviest take priority.
MAX_HOT_MINIMISERS = 1_000_000
COMPARISON_BATCH_SIZE = 100_000

# A segment's start position (document, text variant, word offset), window count and string size in bytes.
# A segment without a string is a known duplicate.
SEGMENT_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("size", "<i4"),
    ]
)
SPANS_SCHEMA = "doc long, variant long, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed`, `kept_text` and `removed` for each row.

    Words are split on whitespace and compared without normalisation. A word is removed if it falls within a
    sequence of `window` words that also starts earlier, either in a document with a smaller id or in the same text.
    All windows are evaluated against the original input. `removed` lists the removed word ranges, and `kept_text`
    joins the remaining words with single spaces.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash. Other columns are ignored, and
    empty input returns no rows.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select("doc_id", sort_key.alias("doc"), text_or_empty().alias("text"))
    # When ids are unique, segments do not need a hash to identify their text.
    variant = (
        F.xxhash64("text")
        if max_group_size(keyed, ["doc"]) > 1
        else F.lit(0).cast("long")
    )
    keyed = keyed.withColumn("variant", variant)
    spans = materialise_as_table(
        _merged(_find_duplicate_spans(keyed.drop("doc_id"), window, bucket_bytes))
    )
    can_broadcast = (
        spans.agg(F.sum(F.size("removed"))).first()[0] or 0
    ) <= BROADCAST_ROWS
    joined = keyed.join(
        F.broadcast(spans) if can_broadcast else never_broadcast(spans),
        ["doc", "variant"],
        "left",
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    deduplicated = F.arrow_udf(
        _remove_spans, "struct<n_words long, n_removed long, kept_text string>"
    )("text", "removed")
    return joined.select("doc_id", deduplicated.alias("cut"), "removed").select(
        "doc_id", "cut.*", "removed"
    )


def _find_duplicate_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    samples = _sample_segments(docs, window, bucket_bytes / SAMPLES_PER_BUCKET)
    segmenter, total_bytes = _build_balanced_segmenter(samples, window, bucket_bytes)
    buckets = parcels.bucket_count(docs, total_bytes, bucket_bytes)
    dictionary = parcels.train_dictionary(samples)

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_segments = (
            segmenter.pieces(batch, texts) for batch, texts in iter_text_blocks(batches)
        )
        for buffer in batch_by_size(
            keyed_segments, lambda pair: pair[1].bytes, bucket_bytes
        ):
            keys = np.concatenate([keys for keys, _ in buffer])
            segments = _Segments.joined([segments for _, segments in buffer])
            buffer.clear()
            first_rows, duplicates = segments.without_copies()
            segments = segments.take(first_rows)
            yield parcels.pack_by_bucket(
                keys[first_rows] % buckets, *segments, dictionary
            )
            yield parcels.pack_by_bucket(
                (duplicates.records["variant"] ^ duplicates.records["doc"]) % buckets,
                *duplicates,
            )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retained: list[_Segments] = []
        unpacked = (_Segments.unpacked(batch, dictionary) for batch in batches)
        for buffer in batch_by_size(
            unpacked, lambda segments: segments.bytes, 2 * bucket_bytes
        ):
            segments = _Segments.joined(retained + buffer)
            buffer.clear()
            first_rows, duplicates = segments.without_copies()
            yield _to_span_batch(duplicates.records, window)
            segments = segments.take(first_rows)
            retained = [segments]
        for segments in retained:
            yield _to_span_batch(segments.repeated_windows(window), window)

    # A duplicate's bucket depends on the rest of its buffer, so a retried task must see its rows in the same order.
    packed = docs.sortWithinPartitions("doc", "variant").mapInArrow(
        partition_segments, parcels.PACKED_BATCH_SCHEMA
    )
    return parcels.shuffle_by_bucket(packed, buckets).applyInArrow(
        find_bucket_duplicates, SPANS_SCHEMA
    )


def _sample_segments(
    docs: DataFrame, window: int, bytes_per_sample: float
) -> DataFrame:
    """Sample about one segment per `bytes_per_sample` bytes, returning its `text` and inverse-probability `weight`.

    Samples are deduplicated because a bucket retains only one copy of each segment.
    """
    segmenter = _Segmenter(window, np.empty(0, np.uint64))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for _, texts in iter_text_blocks(batches):
            _, starts, ends = segmenter.extents(WordSequences.split(texts))
            probabilities = np.minimum((ends - starts) / bytes_per_sample, 1)
            is_sampled = rng.random(len(probabilities)) < probabilities
            strings = texts.slices(starts[is_sampled], ends[is_sampled]).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {"text": strings, "weight": 1 / probabilities[is_sampled]}
            )

    samples = docs.select("text").mapInArrow(
        sample_partition, "text binary, weight double"
    )
    return materialise_as_table(samples.distinct())


def _build_balanced_segmenter(
    samples: DataFrame, window: int, bucket_bytes: int
) -> tuple[_Segmenter, float]:
    """Return a segmenter that avoids hot minimisers (over half a bucket), and its estimated total output bytes."""
    segmenter = _Segmenter(window, np.empty(0, np.uint64))
    for _ in segmenter.widths[1:]:
        overloaded = segmenter.loads(samples).where(F.col("bytes") > bucket_bytes / 2)
        hot_keys = (
            overloaded.orderBy(F.desc("bytes"))
            .limit(MAX_HOT_MINIMISERS)
            .toArrow()["key"]
            .to_numpy()
        )
        if not len(hot_keys):
            break
        segmenter = _Segmenter(
            window, np.union1d(segmenter.hot, hot_keys.view(np.uint64))
        )
    return segmenter, segmenter.loads(samples).agg(F.sum("bytes")).first()[0] or 0


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments, each with a partition key. `hot` is a sorted array of minimisers to avoid."""

    window: int
    hot: np.ndarray

    @property
    def widths(self) -> list[int]:
        return [
            *(width for width in MINIMISER_WORDS if width < self.window),
            self.window,
        ]

    def loads(self, samples: DataFrame) -> DataFrame:
        """Estimate the total segment `bytes` for each partition `key`."""

        def estimate_bytes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_blocks(batches):
                keys, starts, ends = self.extents(WordSequences.split(texts))
                weights = batch["weight"].to_numpy()[texts.rows_at(starts)]
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "bytes": (ends - starts + SEGMENT_DTYPE.itemsize) * weights,
                    }
                )

        return (
            samples.mapInArrow(estimate_bytes, "key long, bytes double")
            .groupBy("key")
            .agg(F.sum("bytes").alias("bytes"))
        )

    def extents(
        self, words: WordSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's partition key and its start and end byte offsets."""
        keys, first_words, last_words = self._runs(words)
        return keys, words.starts[first_words], words.ends[last_words]

    def pieces(
        self, batch: pa.RecordBatch, texts: TextBuffer
    ) -> tuple[np.ndarray, _Segments]:
        words = WordSequences.split(texts).single_spaced()
        keys, first_words, last_words = self._runs(words)
        row_indices = words.rows_at(first_words)
        starts = words.starts[first_words]
        ends = words.ends[last_words]
        doc_keys = [batch[name].to_numpy()[row_indices] for name in ("doc", "variant")]
        fields = [
            *doc_keys,
            first_words - words.offsets[row_indices],
            last_words - first_words - self.window + 2,
            ends - starts,
        ]
        return keys, _Segments(
            np.asarray(np.rec.fromarrays(fields, SEGMENT_DTYPE)),
            words.texts.slices(starts, ends),
        )

    def _runs(self, words: WordSequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's partition key and the indices of its first and last words."""
        hashes = words.hashes()
        window_starts = words.window_starts(self.window)

        def compute_minimisers(width: int) -> np.ndarray:
            return rolling_min(rolling_hash(hashes, width), self.window - width + 1)

        keys = compute_minimisers(self.widths[0])[window_starts]
        for width in self.widths[1:] if len(self.hot) else ():
            is_hot = self.hot.take(np.searchsorted(self.hot, keys), mode="clip") == keys
            if not is_hot.any():
                break
            keys[is_hot] = compute_minimisers(width)[window_starts[is_hot]]
        is_start = run_start_mask(keys, segment_ids(words.window_counts(self.window)))
        starts, sizes = run_starts_and_lengths(is_start)
        n_splits = (sizes - 1) // MAX_SEGMENT_WINDOWS
        is_start[
            np.repeat(starts, n_splits) + MAX_SEGMENT_WINDOWS * ranges(1, n_splits)
        ] = True
        starts, sizes = run_starts_and_lengths(is_start)
        return (
            keys[starts],
            window_starts[starts],
            window_starts[starts] + sizes + self.window - 2,
        )


class _Segments(NamedTuple):
    records: np.ndarray
    strings: pa.Array

    @classmethod
    def joined(cls, parts: list[_Segments]) -> _Segments:
        return cls(
            np.concatenate([part.records for part in parts]),
            pa.concat_arrays([part.strings for part in parts]),
        )

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, dictionary: bytes) -> _Segments:
        records = parcels.unpack_records(batch["records"], SEGMENT_DTYPE)
        strings = TextBuffer.from_parts(
            parcels.decompress_payloads(batch["strings"], dictionary),
            offsets_of(records["size"]),
        )
        return cls(records, strings.column())

    @property
    def bytes(self) -> int:
        return self.records.nbytes + self.strings.nbytes

    def take(self, indices: np.ndarray) -> _Segments:
        return _Segments(self.records.take(indices), self.strings.take(indices))

    def without_copies(self) -> tuple[np.ndarray, _Segments]:
        """Return the index of each string's first occurrence, and all known duplicates with their strings dropped."""
        first_rows, is_duplicate = _find_first_and_duplicate_rows(
            self.strings, self.records
        )
        has_string = self.records["size"] > 0
        duplicates = _merge_adjacent_segments(self.records[is_duplicate | ~has_string])
        duplicates["size"] = 0
        return first_rows[has_string[first_rows]], _Segments(
            duplicates, pa.nulls(len(duplicates), pa.large_binary())
        )

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return records for windows that duplicate an earlier one. Only windows with equal hashes are compared."""
        hashes = [np.empty(0, np.uint64)]
        bounds = [np.empty((2, 0), np.int32)]
        texts = TextBuffer.of(self.strings)
        for rows in iter_block_slices(self.strings):
            words = WordSequences.split(TextBuffer.of(self.strings[rows]))
            window_starts = words.window_starts(window)
            hashes.append(words.window_hashes(window))
            local_bounds = np.stack(
                [words.starts[window_starts], words.ends[window_starts + window - 1]]
            )
            bounds.append((local_bounds + texts.offsets[rows.start]).astype(np.int32))
        hashes = np.concatenate(hashes)
        bounds = np.hstack(bounds)
        order = np.argsort(hashes)
        starts, sizes = run_starts_and_lengths(run_start_mask(hashes[order]))
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]

        is_duplicate = np.zeros(len(hashes), bool)
        for chunk in slices_by_size(sizes, COMPARISON_BATCH_SIZE):
            candidates = np.sort(order[ranges(starts[chunk], sizes[chunk])])
            _, is_confirmed = _find_first_and_duplicate_rows(
                texts.slices(*bounds[:, candidates].astype(np.int64)),
                self._windows(candidates),
            )
            is_duplicate[candidates[is_confirmed]] = True
        return _merge_adjacent_segments(self._windows(np.flatnonzero(is_duplicate)))

    def _windows(self, window_indices: np.ndarray) -> np.ndarray:
        """Return a single-window record for each of `window_indices`."""
        offsets = offsets_of(self.records["windows"])
        segment_indices = np.searchsorted(offsets, window_indices, "right") - 1
        records = self.records.take(segment_indices)
        records["start"] += window_indices - offsets[segment_indices]
        records["windows"] = 1
        return records


def _find_first_and_duplicate_rows(
    strings: pa.Array, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each distinct string's first occurrence, and a mask of one row per later position."""
    string_ids = strings.dictionary_encode().indices.to_numpy()
    sort_keys = [positions["start"], positions["variant"], positions["doc"], string_ids]
    order = np.lexsort(sort_keys)
    is_first = run_start_mask(string_ids[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = run_start_mask(*(key[order] for key in sort_keys)) & ~is_first
    return order[is_first], is_duplicate


def _merge_adjacent_segments(records: np.ndarray) -> np.ndarray:
    """Merge consecutive records from the same text whose window ranges are contiguous."""
    is_start = run_start_mask(records["doc"], records["variant"])
    is_start[1:] |= records["start"][1:] != (records["start"] + records["windows"])[:-1]
    merged = records[is_start]
    merged["windows"] = np.add.reduceat(records["windows"], np.flatnonzero(is_start))
    return merged


def _to_span_batch(records: np.ndarray, window: int) -> pa.RecordBatch:
    positions = {
        name: np.ascontiguousarray(records[name])
        for name in ("doc", "variant", "start")
    }
    return pa.record_batch(
        positions | {"end": records["start"] + records["windows"] + (window - 1)}
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted array of disjoint word ranges."""
    window_spec = "PARTITION BY doc, variant ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_start = f"int(start > coalesce(max(end) OVER ({window_spec} 1 PRECEDING), -1))"
    return (
        spans.selectExpr("*", f"{is_start} AS opens")
        .selectExpr("*", f"sum(opens) OVER ({window_spec} CURRENT ROW) AS stretch")
        .groupBy("doc", "variant", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc", "variant")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in columns:
        for rows in iter_block_slices(texts):
            words, block_spans = (
                WordSequences.split(TextBuffer.of(texts[rows])),
                spans[rows],
            )
            starts, ends = (
                field.to_numpy() for field in block_spans.flatten().flatten()
            )
            base_offsets = np.repeat(
                words.offsets[:-1], block_spans.value_lengths().to_numpy()
            )
            keep_mask = np.ones(len(words.starts), bool)
            keep_mask[ranges(base_offsets + starts, ends - starts)] = False
            n_kept = sums(keep_mask, words.offsets)
            kept_text = (
                words.picked(keep_mask, n_kept)
                .joined()
                .column()
                .cast(pa.binary())
                .view(pa.string())
            )
            yield to_struct_array(
                n_words=words.counts,
                n_removed=words.counts - n_kept,
                kept_text=kept_text,
            )
