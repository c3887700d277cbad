"""Shingle sets and exact filters for partitioning a Jaccard self-join into independent blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import parcels
from touchline.llm.arrays import (
    batch_by_size,
    offsets_of,
    run_start_mask,
    segment_ids,
    ranges,
    rolling_hash,
    run_starts_and_lengths,
    sums,
)
from touchline.llm.linking import components_by_star_contraction
from touchline.llm.texts import (
    TextBuffer,
    WordSequences,
    iter_block_slices,
    iter_text_blocks,
)
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.session import materialise_as_table

BUCKET_POSTINGS = 1_500_000
BUFFER_POSTINGS = 500_000
# Only shingles with a negative hash (about half) get a posting, and a word plus separator is about six bytes.
TEXT_BYTES_PER_POSTING = 12

# A posting holds the first half of a text's digest and a value: 32 bits of a shingle hash, or a shingle count. Each
# text also has a header record with the second half of the digest and its set size; both are 0 in all other records.
POSTING_DTYPE = np.dtype(
    [("text", "<u8"), ("value", "<u4"), ("other_half", "<u8"), ("size", "<u4")]
)
MULTIPLE_TEXTS = 0


def build_shingle_sets(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = WordSequences.split(texts.lowered())
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    hashes = rolling_hash(padded, width)[
        ranges(offsets_of(words.counts + padding)[:-1], counts)
    ].view(np.int64)
    offsets = offsets_of(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, segment_ids(counts))
    return offsets_of(sums(is_first, offsets)), hashes[is_first]


def find_isolated_texts(
    texts: DataFrame, total_bytes: int, width: int, percent: int
) -> DataFrame:
    """Return the `digest` and `n_shingles` of texts guaranteed to have no near duplicate other than exact copies.

    A set cannot reach the similarity threshold if more than 100 - `percent` per cent of its shingles are unique
    to it. A hash-based sample of half the shingles is enough to prove this for most texts. Ambiguous shingles count
    as shared, so there are no false positives. Shingles are deduplicated per buffer so that frequent ones do not
    skew a bucket.
    """
    buckets = parcels.bucket_count(
        texts, total_bytes / TEXT_BYTES_PER_POSTING, BUCKET_POSTINGS
    )

    def extract_postings(
        batch: pa.RecordBatch, block: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets, hashes = build_shingle_sets(block, width)
        headers = np.zeros(len(block), POSTING_DTYPE)
        headers["text"], headers["other_half"] = (
            TextBuffer.of(batch["digest"]).data.view("<u8").reshape(-1, 2).T
        )
        headers["size"] = np.diff(offsets)
        text_ids = np.repeat(headers["text"], sums(hashes < 0, offsets))
        return hashes[hashes < 0], text_ids, headers[headers["size"] > 0]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (
            extract_postings(batch, block) for batch, block in iter_text_blocks(batches)
        )
        for buffer in batch_by_size(
            postings, lambda arrays: len(arrays[0]) + len(arrays[2]), BUFFER_POSTINGS
        ):
            hashes, text_ids, headers = map(np.concatenate, zip(*buffer))
            buffer.clear()
            hashes, text_ids = _find_shingle_owners(hashes, text_ids)
            yield parcels.pack_by_bucket(
                (hashes >> 32) % buckets, _build_postings(text_ids, hashes)
            )
            headers = _deduplicate_postings(headers)
            yield parcels.pack_by_bucket(headers["text"] % buckets, headers)

    def count_unique_shingles(bucket: pa.Table) -> pa.Table:
        text_ids, shingles, headers = _opened(bucket)
        shingles, text_ids = _find_shingle_owners(shingles, text_ids)
        counts = np.concatenate(
            [_build_postings(*np.unique(text_ids, return_counts=True)), headers]
        )
        return pa.table(parcels.pack_by_bucket(counts["text"] % buckets, counts))

    def select_isolated(bucket: pa.Table) -> pa.Table:
        text_ids, counts, headers = _opened(bucket)
        distinct_ids, inverse = np.unique(
            np.concatenate([headers["text"], text_ids]), return_inverse=True
        )
        header_idx, count_idx = np.split(inverse, [len(headers)])
        n_unique = np.bincount(count_idx, counts, len(distinct_ids))[header_idx]
        sizes = headers["size"].astype(np.int64)
        is_collision_free = (np.bincount(header_idx)[header_idx] == 1) & (
            headers["text"] != MULTIPLE_TEXTS
        )
        digests = np.column_stack([headers["text"], headers["other_half"]]).tobytes()
        digests = (
            TextBuffer.from_parts([digests], 16 * np.arange(len(headers) + 1))
            .column()
            .cast(pa.binary())
        )
        is_isolated = is_collision_free & (100 * (sizes - n_unique) < percent * sizes)
        return pa.table({"digest": digests, "n_shingles": sizes}).filter(is_isolated)

    packed_postings = texts.select("digest", "text").mapInArrow(
        emit_postings, parcels.PACKED_BATCH_SCHEMA
    )
    partial_counts = parcels.shuffle_by_bucket(packed_postings, buckets).applyInArrow(
        count_unique_shingles, parcels.PACKED_BATCH_SCHEMA
    )
    return parcels.shuffle_by_bucket(partial_counts, buckets).applyInArrow(
        select_isolated, "digest binary, n_shingles long"
    )


def assign_prefix_blocks(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Assign a `block` to each candidate `node` by prefix filtering, so that similar sets always share a block.

    Shingles are ordered by ascending document frequency. The overlap of two similar sets starts at their first
    shared shingle, so that shingle falls within a short prefix of both sets, and an even shorter prefix of the
    smaller one (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Sets that share such
    a shingle are connected to a single leader rather than pairwise. Boilerplate only connects sets that consist
    mostly of it.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("first_holder")
    )

    # Shingles with the same document frequency and minimum node sort together, so they are processed as one group.
    group_keys = ["holders", "first_holder"]
    shared_postings = lookup_join(
        postings,
        never_broadcast(frequencies.where("holders > 1")),
        ["shingle"],
        "inner",
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(*map(F.desc, group_keys))
    )
    prefixes = (
        shared_postings.groupBy("node", *group_keys)
        .count()
        .withColumn("rest", suffix_size)
        .join(shingle_sets.select("node", "n_shingles"), "node")
        .where(f"100 * rest >= {percent} * n_shingles")
    )
    can_be_smaller = F.expr(f"(100 + {percent}) * rest >= 2 * {percent} * n_shingles")
    prefixes = materialise_as_table(
        prefixes.select("node", *group_keys, can_be_smaller.alias("can_be_smaller"))
    )
    leaders = (
        prefixes.where("can_be_smaller")
        .groupBy(*group_keys)
        .agg(F.min("node").alias("leader"))
    )
    edges = lookup_join(prefixes, leaders, group_keys, "inner").selectExpr(
        "node AS a", "leader AS b"
    )
    return components_by_star_contraction(
        materialise_as_table(edges.distinct()), []
    ).withColumnRenamed("component", "block")


def _find_shingle_owners(
    shingles: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in input order, each with its text id, or `MULTIPLE_TEXTS` if it is shared."""
    order = np.argsort(shingles)
    duplicate_positions = np.flatnonzero(~run_start_mask(shingles[order]))
    starts, sizes = run_starts_and_lengths(np.diff(duplicate_positions, prepend=-1) > 1)
    first_rows = np.repeat(order[duplicate_positions[starts] - 1], sizes)
    duplicate_rows = order[duplicate_positions]
    owners = text_ids.copy()
    owners[first_rows[text_ids[first_rows] != text_ids[duplicate_rows]]] = (
        MULTIPLE_TEXTS
    )
    return np.delete(shingles, duplicate_rows), np.delete(owners, duplicate_rows)


def _build_postings(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    records = np.zeros(len(text_ids), POSTING_DTYPE)
    records["text"], records["value"] = text_ids, values
    return records


def _opened(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a bucket in chunks and return its postings' text ids and values, plus its distinct header records."""
    text_ids, values, headers = [], [], []
    for rows in iter_block_slices(bucket["records"]):
        records = parcels.unpack_records(bucket["records"][rows], POSTING_DTYPE)
        has_value = records["size"] == 0
        text_ids.append(records["text"][has_value])
        values.append(records["value"][has_value])
        headers.append(records.compress(~has_value))
    return (
        np.concatenate(text_ids),
        np.concatenate(values),
        _deduplicate_postings(np.concatenate(headers)),
    )


def _deduplicate_postings(headers: np.ndarray) -> np.ndarray:
    sorted_headers = headers.take(np.lexsort([headers["other_half"], headers["text"]]))
    return sorted_headers.compress(
        run_start_mask(sorted_headers["text"], sorted_headers["other_half"])
    )
