"""Detect benchmark contamination in documents with word-level Wu-Manber search.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). The patterns are sliding word
windows over the benchmark items. They are sent to the executors one size-bounded benchmark shard at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    lists,
    run_start_mask,
    slices_by_size,
    ranges,
    rolling_hash,
    run_starts_and_lengths,
    to_struct_array,
)
from touchline.llm.texts import (
    TextBuffer,
    WordSequences,
    build_byte_classes,
    map_texts,
    count_text_bytes,
    text_digest,
    text_or_empty,
)
from touchline.operators.frames import union_by_name, unique_column_name
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.operators.ranking import with_running_total
from touchline.session import materialise_as_table

WINDOW_WORDS = 10
# Bytes of benchmark text per corpus scan. The search tables need about eight times as much memory.
PASS_BYTES = 8 << 20

WORD_BYTES = build_byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
BLOCK_WORDS = 3
LANE_WORDS = 64
COMPARISONS_PER_BATCH = 100_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Match documents against the `benchmark` items (`item_id`, `text`), adding `n_words`, `hits` and `n_hit`.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. An item's
    windows are its sequences of `window` consecutive words, or the whole item if it is shorter. `hits` is the
    sorted list of word ranges (`start`, exclusive `end`, `item_id`) covered by matches of an item's windows, and
    `n_hit` is the number of words covered by at least one range.

    Null and empty texts have no words in either input, and an empty benchmark produces no hits. Items with a null
    id still match. Items with the same text are all reported, but duplicate items are reported once. Documents are
    processed independently, and empty input gives empty output. Other columns are preserved unless they share a
    name with an output column.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).where(
        "text != ''"
    )
    first_shard, *other_shards = _split_benchmark(items, pass_bytes)
    matches = _build_search_column(first_shard, window)
    if not other_shards:
        return _with_contamination_columns(docs, matches["n_words"], matches["hits"])

    digest_col = unique_column_name(docs, "digest")
    extra_hits_col = unique_column_name(docs, "more_hits")
    shard_hits = union_by_name(
        _materialise_hits(docs, shard, window) for shard in other_shards
    )
    merged = (
        shard_hits.groupBy("digest")
        .agg(F.flatten(F.collect_set("hits")))
        .toDF(digest_col, extra_hits_col)
    )
    joined = lookup_join(
        docs.withColumn(digest_col, text_digest()),
        never_broadcast(merged),
        [digest_col],
    )
    hits = F.concat(matches["hits"], F.coalesce(extra_hits_col, F.array()))
    return _with_contamination_columns(joined, matches["n_words"], hits).drop(
        digest_col, extra_hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no `find_contamination` hits, unchanged. Null and empty texts are kept."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, window)
        .where(F.size("hits") == 0)
        .select("row.*")
    )


def _split_benchmark(items: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """Split the items into shards that exceed `pass_bytes` by at most one item."""
    n_shards = math.ceil(count_text_bytes(items) / pass_bytes)
    if n_shards <= 1:
        return [items]
    sized = items.withColumn("size", F.octet_length("text"))
    with_totals = with_running_total(sized, [], ["item_id", "text"], "size", "end")
    sharded = materialise_as_table(
        with_totals.withColumn("share", F.expr(f"(end - size) div {pass_bytes}")),
        ["share"],
    )
    return [
        sharded.where(F.col("share") == shard).select("item_id", "text")
        for shard in range(n_shards)
    ]


def _build_search_column(items: DataFrame, window: int) -> Column:
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"struct<n_words long, hits array<struct<start long, end long, item_id {id_type}>>>"
    return map_texts(_BenchmarkMatcher(items.toArrow(), window).search, return_type)


def _materialise_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    hits = F.filter(
        F.array(_build_search_column(items, window)["hits"]),
        lambda doc_hits: F.size(doc_hits) > 0,
    )
    return materialise_as_table(
        docs.select(text_digest().alias("digest"), F.explode(hits).alias("hits"))
    )


def _with_contamination_columns(
    docs: DataFrame, n_words: Column, hits: Column
) -> DataFrame:
    def add_hit(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc["reach"], hit["end"])
        new_words = max_end - F.greatest(acc["reach"], hit["start"])
        return F.struct(
            (acc["words"] + new_words).alias("words"), max_end.alias("reach")
        )

    result = docs.withColumns(
        {"n_words": n_words, "hits": F.array_distinct(F.sort_array(hits))}
    )
    return result.withColumn(
        "n_hit",
        F.aggregate("hits", F.expr("struct(0L AS words, 0L AS reach)"), add_hit)[
            "words"
        ],
    )


class _BenchmarkMatcher:
    """Runs a separate search per window length, because the shortest pattern limits a search's shift distance."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks()
        words = WordSequences.split(
            TextBuffer.of(items["text"]).lowered(), WORD_BYTES
        ).single_spaced()
        hashes = words.hashes()
        widths = np.minimum(words.counts, window)
        self._searches = [
            _WuManber(words, hashes, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def search(self, texts: TextBuffer) -> pa.Array:
        words = WordSequences.split(texts.lowered(), WORD_BYTES)
        hashes = words.hashes()
        matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *(search.covered(words, hashes) for search in self._searches),
            ]
        )
        starts, ends, items = matches[:, np.argsort(matches[0])]
        doc_offsets = words.offsets[words.rows_at(starts)]
        hits = to_struct_array(
            start=starts - doc_offsets,
            end=ends - doc_offsets,
            item_id=self._ids.take(items),
        )
        return to_struct_array(
            n_words=words.counts,
            hits=lists(np.searchsorted(starts, words.offsets), hits),
        )


class _WuManber:
    """Wu-Manber shift table and suffix buckets for the `width`-word windows of the given items."""

    def __init__(
        self, words: WordSequences, hashes: np.ndarray, items: np.ndarray, width: int
    ):
        self._width = width
        self._block = min(BLOCK_WORDS, (width + 1) // 2)
        counts = words.window_counts(width)[items]
        starts = ranges(words.offsets[items], counts)
        items = np.repeat(items, counts)
        _, unique_indices = np.unique(
            rolling_hash(hashes, width)[starts] + items.view(np.uint64),
            return_index=True,
        )
        keys = self._bucket_keys(hashes, starts)
        order = unique_indices[np.argsort(keys[unique_indices])]
        starts = starts[order]
        self._keys = keys[order]
        self._items = items[order]
        self._texts = words.texts
        self._starts = words.starts[starts]
        self._ends = words.ends[starts + width - 1]

        max_shift = width - self._block + 1
        self._slot_bits = max(16, (8 * len(starts)).bit_length())
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slots(hashes, starts + offset)] = max_shift - 1 - offset

    def covered(self, words: WordSequences, hashes: np.ndarray) -> np.ndarray:
        """Return the maximal word ranges covered by each item's matches, as rows of starts, ends and item indices."""
        candidates = self._candidates(hashes)
        candidates = candidates[
            candidates + self._width <= words.offsets[words.rows_at(candidates) + 1]
        ]
        keys = self._bucket_keys(hashes, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts

        occurrences = [np.empty((2, 0), np.int64)]
        for batch in slices_by_size(sizes, COMPARISONS_PER_BATCH):
            starts = np.repeat(candidates[batch], sizes[batch])
            patterns = ranges(bucket_starts[batch], sizes[batch])
            occurrences.append(
                np.stack([starts, self._items[patterns]])[
                    :, self._are_equal(words, starts, patterns)
                ]
            )
        matches = np.hstack(occurrences)
        starts, items = matches[:, np.lexsort(matches)]
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(items, words.rows_at(starts))
            | (np.diff(starts, prepend=0) > self._width)
        )
        return np.stack(
            [
                starts[run_starts],
                starts[run_starts + run_lengths - 1] + self._width,
                items[run_starts],
            ]
        )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions the shift table cannot rule out, using a vectorised scan with a cursor per lane."""
        end = len(hashes) - self._width + 1
        cursors = np.arange(0, end, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + self._width - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidates)

    def _are_equal(
        self, words: WordSequences, starts: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        widths = np.full(len(starts), self._width)
        candidate_texts = words.picked(ranges(starts, widths), widths).joined().column()
        pattern_texts = self._texts.slices(self._starts[patterns], self._ends[patterns])
        return pc.equal(candidate_texts, pattern_texts).to_numpy(zero_copy_only=False)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build a key per window: the suffix hash (high bits) selects a bucket and the prefix hash filters it."""
        suffix = self._block_hashes(hashes, starts + self._width - self._block)
        return suffix >> 32 << 32 | self._block_hashes(hashes, starts) >> 32

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (self._block_hashes(hashes, starts) >> (64 - self._slot_bits)).view(
            np.int64
        )

    def _block_hashes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        block_hashes = hashes[starts]
        for offset in range(1, self._block):
            block_hashes = block_hashes * GOLDEN_RATIO_64 + hashes[starts + offset]
        return block_hashes
