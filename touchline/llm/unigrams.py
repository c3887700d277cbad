"""A unigram model with add-one smoothing and no vocabulary limit, used as a baseline for stronger language models.

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text token. Each word is identified
by a 64-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lists, offsets_of, to_struct_array, sums
from touchline.llm.counting import count_in_texts
from touchline.llm.texts import TextBuffer, WordSequences, map_texts
from touchline.operators.joins import never_broadcast
from touchline.session import materialise_as_table

# Maximum number of frequent tokens (16 bytes each) sent to tasks for map-side lookup. The rest are joined.
FREQUENT_TOKENS = 500_000
END_KEY = 0


@dataclass(frozen=True)
class UnigramModel:
    """The `count` per token `key`, the total and distinct token counts, and the minimum count of a frequent token."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent_from: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_frequent_tokens: int = FREQUENT_TOKENS
    ) -> UnigramModel:
        """Count tokens across all rows. A null or empty text contributes only the end-of-text token."""
        counts = materialise_as_table(
            count_in_texts(docs, lambda texts: _tokenise(texts)[0])
        )
        histogram = (
            counts.groupBy(F.length(F.bin("count")))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        num_tokens = 0
        vocab_size = 0
        min_frequent_count = 1
        for bit_length, num_keys, bucket_total in sorted(histogram, reverse=True):
            num_tokens = num_tokens + bucket_total
            vocab_size = vocab_size + num_keys
            if vocab_size > max_frequent_tokens:
                min_frequent_count = max(min_frequent_count, 1 << bit_length)
        return cls(counts, num_tokens, vocab_size, min_frequent_count)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens`, `n_known`, `train_tokens` (N) and `base_score`.

        The score sums log10((c + 1) / (N + V + 1)) over tokens, for training count c and vocabulary size V.
        Frequent tokens are looked up map-side. Only rare tokens are shuffled, so common words cannot skew the
        join. Rows are scored independently. Other columns pass through unless they share an output column's name.
        """
        frequent = self.counts.where(F.col("count") >= self.frequent_from).toArrow()
        index = pd.Index(frequent["key"].to_numpy())
        log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)

        def look_up_tokens(texts: TextBuffer) -> pa.Array:
            keys, offsets = _tokenise(texts)
            positions = index.get_indexer(keys)
            rare_keys = lists(
                offsets_of(sums(positions < 0, offsets)), keys[positions < 0]
            )
            return to_struct_array(
                n_tokens=np.diff(offsets),
                logs=sums(log_counts[positions], offsets),
                rare=rare_keys,
            )

        passthrough = docs.drop(
            "text", "n_tokens", "n_known", "train_tokens", "base_score"
        )
        lookup = map_texts(
            look_up_tokens, "struct<n_tokens long, logs double, rare array<long>>"
        )
        doc_stats = docs.select(
            F.struct(passthrough["*"]).alias("row"), lookup.alias("found")
        ).select("row", "found.*")
        doc_stats = materialise_as_table(
            doc_stats.withColumn("line", F.monotonically_increasing_id())
        )
        rare_stats = (
            doc_stats.select("line", F.explode("rare").alias("key"))
            .join(never_broadcast(self.counts), "key")
            .groupBy("line")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_total = math.log10(self.tokens + self.distinct + 1)
        return doc_stats.join(rare_stats, "line", "left").selectExpr(
            "row.*",
            "n_tokens",
            "n_tokens - size(rare) + coalesce(rare_known, 0) AS n_known",
            f"{self.tokens}L AS train_tokens",
            f"logs + coalesce(rare_logs, 0) - n_tokens * {log_total}d AS base_score",
        )


def _tokenise(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys and each text's offset into it."""
    words = WordSequences.split(texts.lowered())
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], END_KEY
    ), offsets_of(words.counts + 1)
