"""Select documents that resemble a target distribution using importance resampling (DSIR).

Based on Xie et al., "Data selection for language models via importance resampling" (2023). Word unigrams and
bigrams are hashed into buckets, and separate bag-of-n-grams models are fitted to the target and the raw corpus.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import offsets_of, rolling_hash, to_struct_array, sums
from touchline.llm.labels import sample_labels
from touchline.llm.texts import (
    TextBuffer,
    WordSequences,
    build_byte_classes,
    map_texts,
    iter_text_blocks,
    text_or_empty,
)
from touchline.operators.ranking import with_row_number
from touchline.operators.sampling import HASH_RANGE, uniform_hash
from touchline.session import materialise_as_table

BUCKETS = 10_000
MAX_LABELS = 200_000
# Alphanumeric runs and punctuation runs are both tokenized as words.
WORD_BYTES = build_byte_classes(rb"[\w\x80-\xFF]", rb"\S")


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model that stores ln(target probability / raw corpus probability) for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        buckets: int = BUCKETS,
        max_labels: int = MAX_LABELS,
    ) -> ImportanceModel:
        """Fit the raw and target models in one pass, pre-aggregating bucket counts within each task.

        The raw model uses all of `docs`. The target model uses documents with `quality` 1 in a sample of at most
        `max_labels` rows of `labels`. It is smoothed towards the raw model, so an empty target gives equal weights.
        """

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * buckets, np.int64)
            for batch, texts in iter_text_blocks(batches):
                is_target = (
                    batch["label"].fill_null(False).to_numpy(zero_copy_only=False)
                )
                for features, sizes in _hash_ngram_features(texts, buckets):
                    counts += np.bincount(
                        features + np.repeat(is_target * buckets, sizes),
                        minlength=2 * buckets,
                    )
            non_target, target = counts.reshape(2, buckets)
            nonzero = np.flatnonzero(non_target + target)
            yield pa.record_batch(
                {
                    "bucket": nonzero,
                    "raw": (non_target + target)[nonzero],
                    "target": target[nonzero],
                }
            )

        labelled = docs.select("doc_id", text_or_empty().alias("text"))
        labelled = labelled.join(
            sample_labels(labels, "quality", max_labels), "doc_id", "left"
        ).drop("doc_id")
        partial_counts = labelled.mapInArrow(
            count_features, "bucket long, raw long, target long"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )

        raw_counts, target_counts = (
            np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), buckets)
            for name in ("raw", "target")
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add or replace `n_features` and `log_weight`; both are 0 for a null or empty text."""
        weights = map_texts(self._weigh, "struct<n_features long, log_weight double>")
        return docs.withColumns(
            {name: weights[name] for name in ("n_features", "log_weight")}
        )

    def _weigh(self, texts: TextBuffer) -> pa.Array:
        ngrams = _hash_ngram_features(texts, len(self.log_ratios))
        return to_struct_array(
            n_features=sum(sizes for _, sizes in ngrams),
            log_weight=sum(
                sums(self.log_ratios[features], offsets_of(sizes))
                for features, sizes in ngrams
            ),
        )


def importance_resample(
    weighted_docs: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Add `draw`, the row's 1-based rank in a weighted sample without replacement, and a `selected` flag.

    The top `fraction` of rows, rounded to a whole row count, is selected. The noise depends only on `doc_id`
    and `seed`, so results are reproducible. Ties go to the lower id, and duplicate rows get consecutive ranks.
    The sort is range-partitioned rather than run in a single task; drop `text` first unless it is needed.
    Existing `draw` and `selected` columns are replaced, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    uniform = F.greatest(
        uniform_hash("doc_id", f"gumbel {seed}"), F.lit(1 / HASH_RANGE)
    )
    sort_key = F.log(-F.log(uniform)) - F.col("log_weight")
    keyed = materialise_as_table(
        weighted_docs.select(
            F.struct("*").alias("row"), "doc_id", sort_key.alias("lateness")
        )
    )
    ranked = with_row_number(keyed, [], ["lateness", "doc_id"], "draw")
    input_columns = [
        F.col("row")[name].alias(name)
        for name in weighted_docs.drop("draw", "selected").columns
    ]
    return ranked.select(
        *input_columns,
        "draw",
        (F.col("draw") <= round(fraction * keyed.count())).alias("selected"),
    )


def _hash_ngram_features(
    texts: TextBuffer, buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket indices, feature count per text) for unigrams and for bigrams."""
    words = WordSequences.split(texts.lowered(), WORD_BYTES)
    unigrams = words.hashes()
    bigrams = rolling_hash(unigrams, 2)[words.window_starts(2)]
    return [
        (((hashes >> 32) * buckets >> 32).view(np.int64), words.window_counts(width))
        for width, hashes in ((1, unigrams), (2, bigrams))
    ]
