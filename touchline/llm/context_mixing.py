"""Bit-level text scoring with online logistic context mixing.

Based on Mahoney, "Adaptive weighing of context models for lossless data compression" (2005). Each bit is predicted by:

1. one predictor per order, using zero and one counts keyed by the hash of the preceding bytes and bits;
2. a mixer, which sums their log odds using weights gated on context frequency;
3. an adaptive probability map, which calibrates over- or underconfident mixer outputs;
4. a final mixer, which keeps adapting within each text from the bits already scored.

A single adaptive pass over a corpus cannot be distributed. However, byte n-gram counts are sufficient statistics
for steps 1 to 3, so Spark computes them over all texts. The predictors are aggregated from that table, and the
mixer and probability map are trained online on its shards and then averaged.

Counts stay in tables regardless of their cardinality. During scoring, steps 1 to 3 run once per distinct n-gram.
Predictions for a bounded number of frequent n-grams are broadcast; the rest are joined to the texts.

Text is normalised by splitting on whitespace, lowercasing A-Z, joining with single spaces and adding an end marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import offsets_of, run_start_mask, run_starts_and_lengths
from touchline.llm.counting import count_in_texts, frequent_from
from touchline.llm.mixer import STEP_BYTES, Mixer, adaptive_coding_cost
from touchline.llm.parcels import MAX_TASKS, bucket_count
from touchline.llm.texts import (
    TextBuffer,
    iter_text_blocks,
    count_text_bytes,
    text_or_empty,
)
from touchline.operators.batches import build_output_schema, split_by_key
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.session import materialise_as_table

ORDERS = (1, 2, 3, 4)
SHARD_GRAMS = 100_000
# Broadcast at most this many of the most frequent n-grams (72 bytes each).
FREQUENT_GRAMS = 200_000
# In the worst case, a block has no frequent n-grams and its joined predictions are 72x its size.
JOINED_BLOCK_BYTES = 1 << 20
BLOCKS_PER_TASK = 24

# Sentinel bytes that never occur in UTF-8. FILLER pads both ends of each text and is not predicted.
FILLER, END = b"\xfe", b"\xff"


@dataclass(frozen=True)
class ContextEncoder:
    """Extracts n-grams and their contexts. Each n-gram is a little-endian `key` whose last byte is the target."""

    orders: tuple[int, ...]

    def hashed(self, order: int) -> Column:
        """Return the 64-bit hash of an n-gram's context for the given order. Counts are tracked per hash."""
        context = F.shiftrightunsigned("key", 8 * (self.orders[-1] - order)).bitwiseAND(
            256**order - 1
        )
        return F.xxhash64(F.lit(order), context)

    def predicted_byte(self) -> Column:
        return F.shiftrightunsigned("key", 8 * self.orders[-1]).cast("int")

    def grams(
        self, texts: TextBuffer, step: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad each text to a multiple of `step` and return the n-grams, text offsets and unpadded sizes."""
        max_order = self.orders[-1]
        normalised = [
            b" ".join(texts[row].lower().split()) + END for row in range(len(texts))
        ]
        sizes = np.array([len(text) for text in normalised])
        padded_sizes = -(-(sizes + max_order) // step) * step
        offsets = offsets_of(padded_sizes)
        parts = (
            text.ljust(size, FILLER) for text, size in zip(normalised, padded_sizes)
        )
        buffer = TextBuffer.from_parts([FILLER * max_order, *parts], offsets)
        return (
            (buffer.grams(8)[: offsets[-1]] & (256 ** (max_order + 1) - 1)).view(
                np.int64
            ),
            offsets,
            sizes,
        )

    def is_predicted(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams >> 8 * self.orders[-1] & 0xFF != ord(FILLER)


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained mixer and the materialised table of training n-gram counts (`key`, `count`)."""

    contexts: ContextEncoder
    grams: DataFrame
    mixer: Mixer

    @classmethod
    def fit(
        cls, docs: DataFrame, orders: tuple[int, ...] = ORDERS
    ) -> ContextMixingModel:
        """Train on the full text of every row in `docs`. The model is independent of input partitioning.

        `orders` must hold two or more context lengths of 0 to 7 bytes. With no training data, each bit costs one bit.
        """
        encoder = ContextEncoder(tuple(sorted(set(orders))))
        if (
            len(encoder.orders) < 2
            or not 0 <= encoder.orders[0] < encoder.orders[-1] <= 7
        ):
            raise ValueError(
                "orders must be two or more context lengths of 0 to 7 bytes"
            )

        def extract_ngrams(texts: TextBuffer) -> np.ndarray:
            keys, *_ = encoder.grams(texts)
            return keys[encoder.is_predicted(keys)]

        ngrams = materialise_as_table(count_in_texts(docs, extract_ngrams))
        return cls(encoder, ngrams, _train_mixer(ngrams, encoder))

    def score(
        self,
        docs: DataFrame,
        frequent_grams: int = FREQUENT_GRAMS,
        block_bytes: int = JOINED_BLOCK_BYTES,
    ) -> DataFrame:
        """Add or replace `score` (the log10 probability of the full `text`) and `bits_per_byte`.

        The end marker counts as a byte, and is the only byte of a null or empty text. The final mixer resets for
        each text, so rows are scored independently, duplicates get identical scores and empty input gives empty
        output. `frequent_grams` and `block_bytes` only affect performance.
        """
        input_df = docs.drop("score", "bits_per_byte")
        num_blocks = bucket_count(docs, count_text_bytes(docs), block_bytes)
        aliases = [
            name if name == "text" else f"_{i}"
            for i, name in enumerate(input_df.columns)
        ]
        metadata_json = F.to_json(
            F.struct(F.lit(0), *(name for name in aliases if name != "text"))
        )
        rows = input_df.toDF(*aliases).withColumn(
            "block", F.pmod(F.xxhash64("text", metadata_json), F.lit(num_blocks))
        )

        frequent_keys = self.grams.where(
            F.col("count") >= frequent_from(self.grams, frequent_grams)
        ).select("key")
        rare_keys = materialise_as_table(self._rare_grams(rows, frequent_keys))
        predictions = materialise_as_table(
            self.opinions_on(frequent_keys.union(rare_keys.select("key")))
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            _index_predictions_by_key(
                [predictions.join(frequent_keys, "key", "semi").toArrow()]
            )
        )
        encoder = self.contexts

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                keyed for batch in batches for keyed in split_by_key(batch, ["block"])
            )
            for _, block in groupby(parts, itemgetter(0)):
                joined = []
                for _, part in block:
                    first_text_row = part.num_rows - part["key"].null_count
                    joined += (
                        [pa.table(part[:first_text_row].select(["key", "opinions"]))]
                        if first_text_row
                        else []
                    )
                    if first_text_row < part.num_rows:
                        lookups = (
                            [broadcast.value, _index_predictions_by_key(joined)]
                            if joined
                            else [broadcast.value]
                        )
                        yield from _score_batch(
                            part[first_text_row:].select(aliases), encoder, lookups
                        )

        rare_predictions = lookup_join(
            rare_keys.distinct(), never_broadcast(predictions), ["key"], "inner"
        )
        return (
            rows.unionByName(rare_predictions, allowMissingColumns=True)
            .repartition(
                min(bucket_count(docs, num_blocks, BLOCKS_PER_TASK), MAX_TASKS), "block"
            )
            .sortWithinPartitions("block", F.isnull("key"))
            .mapInArrow(
                score_blocks,
                build_output_schema(
                    rows, aliases, "score double, bits_per_byte double"
                ),
            )
            .toDF(*input_df.columns, "score", "bits_per_byte")
        )

    def evidence_on(self, keys: DataFrame) -> DataFrame:
        """Return each distinct `key` with its training bit counts in `evidence`, as packed by `_with_bit_counts`."""
        by_key = self.grams.unionByName(
            keys.selectExpr("key", "0L AS count", "true AS is_wanted"), True
        ).groupBy("key")
        ngrams = materialise_as_table(
            by_key.agg(
                F.sum("count").alias("count"), F.max("is_wanted").alias("is_wanted")
            )
        )
        return _with_bit_counts(
            ngrams.where("is_wanted"), ngrams, self.contexts
        ).select("key", "evidence")

    def opinions_on(self, keys: DataFrame) -> DataFrame:
        """Return each distinct `key` with `opinions`: two mixer predictions per target bit, as packed floats."""
        mixer = self.mixer
        num_orders = len(self.contexts.orders)

        @F.arrow_udf("binary")
        def predict_bits(bit_counts: pa.Array) -> pa.Array:
            return _packed(
                np.stack(
                    mixer.opinions(*unpack_bit_counts(bit_counts, num_orders)), axis=1
                )
            )

        return self.evidence_on(keys).select(
            "key", predict_bits("evidence").alias("opinions")
        )

    def _rare_grams(self, df: DataFrame, frequent_keys: DataFrame) -> DataFrame:
        """Return (`block`, `key`) rows for the n-grams in each block that are not in `frequent_keys`."""
        encoder = self.contexts
        frequent_index = pd.Index(frequent_keys.toArrow()["key"].to_numpy())

        def find_rare_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, texts in iter_text_blocks(batches):
                keys, offsets, _ = encoder.grams(texts)
                indices = np.flatnonzero(
                    (frequent_index.get_indexer(keys) < 0) & encoder.is_predicted(keys)
                )
                blocks = part["block"].take(
                    np.searchsorted(offsets, indices, "right") - 1
                )
                rare_keys = pa.table({"block": blocks, "key": keys[indices]})
                yield from rare_keys.group_by(
                    ["block", "key"], use_threads=False
                ).aggregate([]).to_batches()

        return df.select("block", text_or_empty().alias("text")).mapInArrow(
            find_rare_keys, "block long, key long"
        )


def unpack_bit_counts(
    bit_counts: pa.Array | pa.ChunkedArray, num_orders: int
) -> np.ndarray:
    """Unpack the matching-bit and opposite-bit counts, each indexed by order, n-gram and bit."""
    return (
        TextBuffer.of(bit_counts)
        .data.view(np.float32)
        .reshape(-1, num_orders, 2, 8)
        .transpose(2, 1, 0, 3)
    )


def _with_bit_counts(
    query_ngrams: DataFrame, ngrams: DataFrame, encoder: ContextEncoder
) -> DataFrame:
    """Return `query_ngrams`, a subset of the materialised `ngrams`, with packed bit counts in `evidence`.

    For each order, these count how often each bit had the matching and the opposite value in its context. A context
    has at most 256 rows, one per next byte, so its bits are counted in a single task without skew.
    """
    byte = encoder.predicted_byte().alias("byte")
    hashes = [encoder.hashed(order) for order in encoder.orders]
    num_shards = bucket_count(ngrams, ngrams.count() * len(hashes), SHARD_GRAMS)
    next_byte_counts = (
        ngrams.select(F.explode(F.array(*hashes)).alias("context"), byte, "count")
        .groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .withColumn("shard", F.pmod("context", F.lit(num_shards)))
    )
    predictors = next_byte_counts.groupBy("shard").applyInArrow(
        _count_bits, "context long, byte int, counts binary"
    )
    predictors = never_broadcast(materialise_as_table(predictors))
    contexts = query_ngrams.select(
        "key", "count", byte, F.posexplode(F.array(*hashes)).alias("place", "context")
    )
    by_order = [
        F.max(F.when(F.col("place") == i, F.col("counts"))) for i in range(len(hashes))
    ]
    joined = lookup_join(contexts, predictors, ["context", "byte"], "inner")
    return joined.groupBy("key", "count").agg(F.concat(*by_order).alias("evidence"))


def _count_bits(followers: pa.Table) -> pa.Table:
    followers = followers.sort_by([("context", "ascending"), ("byte", "ascending")])
    context, byte, count = (
        followers[name].to_numpy() for name in ("context", "byte", "count")
    )

    def sum_by_prefix(num_bits: int) -> np.ndarray:
        starts, sizes = run_starts_and_lengths(
            run_start_mask(context, byte >> 8 - num_bits)
        )
        return np.repeat(np.add.reduceat(count, starts), sizes)

    prefix_counts = np.column_stack([sum_by_prefix(num_bits) for num_bits in range(9)])
    counts = _packed(np.hstack([prefix_counts[:, 1:], -np.diff(prefix_counts)]))
    return followers.select(["context", "byte"]).append_column("counts", counts)


def _train_mixer(ngrams: DataFrame, encoder: ContextEncoder) -> Mixer:
    """Train one mixer per shard on leave-one-out counts and average their parameters."""

    def train(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        mixer = Mixer(len(encoder.orders))
        matching_counts, opposite_counts = unpack_bit_counts(
            shard["evidence"], len(encoder.orders)
        )
        for rows, weights in mixer.lessons(shard["count"].to_numpy()):
            mixer.learn(matching_counts[:, rows] - 1, opposite_counts[:, rows], weights)
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    num_shards = math.ceil(ngrams.count() / SHARD_GRAMS) or 1
    shard_id = F.pmod(F.xxhash64("key"), F.lit(num_shards)).cast("int")
    by_shard = _with_bit_counts(ngrams, ngrams, encoder).withColumn("shard", shard_id)
    by_shard = by_shard.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    mixer = Mixer(len(encoder.orders))
    for index, value in (
        by_shard.applyInArrow(train, "place long, value float")
        .groupBy("place")
        .avg("value")
        .collect()
    ):
        mixer.parameters[index] = value
    return mixer


def _score_batch(
    batch: pa.RecordBatch,
    encoder: ContextEncoder,
    lookups: list[tuple[pd.Index, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for part, texts in iter_text_blocks([batch], 2 * JOINED_BLOCK_BYTES):
        ngrams, offsets, sizes = encoder.grams(texts, STEP_BYTES)
        encoded = pa.array(ngrams).dictionary_encode()
        # Padding is in neither lookup table. With no prediction, each padding bit costs exactly one bit.
        predictions = np.zeros((len(encoded.dictionary), 2, 8), np.float32)
        for keys, values in lookups:
            indices = keys.get_indexer(encoded.dictionary.to_numpy())
            predictions[indices >= 0] = values[indices[indices >= 0]]
        bits = adaptive_coding_cost(
            predictions.transpose(1, 0, 2).copy(), encoded.indices.to_numpy(), offsets
        )
        bits = np.maximum(bits - 8 * (np.diff(offsets) - sizes), 0)
        scores = {"score": bits * -math.log10(2), "bits_per_byte": bits / sizes}
        yield pa.record_batch(
            [*part.columns, *scores.values()], [*part.column_names, *scores]
        )


def _index_predictions_by_key(parts: list[pa.Table]) -> tuple[pd.Index, np.ndarray]:
    table = pa.concat_tables(parts)
    return pd.Index(table["key"].to_numpy()), TextBuffer.of(
        table["opinions"]
    ).data.view(np.float32).reshape(-1, 2, 8)


def _packed(values: np.ndarray) -> pa.Array:
    """Serialise each row of an array as packed float32 bytes."""
    width = 4 * math.prod(values.shape[1:])
    return (
        TextBuffer(
            values.astype(np.float32).tobytes(), np.arange(len(values) + 1) * width
        )
        .column()
        .cast(pa.binary())
    )
