"""Compression-based toxicity classification using two zstandard dictionaries.

Each window of text is compressed with one dictionary trained on toxic text and one trained on ordinary text. The
window is flagged if the toxic dictionary saves at least a calibrated number of bytes. A document's *evidence* is
the maximum, over all passages, of the bytes saved by flagged windows minus a penalty for every window. This sum
grows without bound for toxic text, whereas its random maximum in clean text grows with the logarithm of the
length (Karlin and Altschul, 1990), so that term is subtracted. Logistic regression maps evidence to a probability.

The two classes share nearly all their vocabulary, so independently trained dictionaries differ mostly by noise.
Each word is therefore encoded as an eight-byte hash, so that only whole words match, and the dictionaries are
trained jointly. Each holds the words that are common in both classes or significantly more common in its own.
Shared words cancel out, and words whose class association could be noise are excluded from both dictionaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    lists,
    offsets_of,
    ranges,
    rolling_hash,
    to_struct_array,
    sums,
)
from touchline.llm.labels import sample_labels
from touchline.llm.texts import (
    TextBuffer,
    WordSequences,
    build_byte_classes,
    map_texts,
    text_or_empty,
)
from touchline.operators.batches import to_list_array
from touchline.operators.frames import get_parallelism, union_by_name
from touchline.session import materialise_as_table

MAX_LABELS = 20_000
WINDOW_WORDS = 32
# Minimum document frequency for a word to be considered common in a class.
COMMON_WORD_FRACTION = 0.1
# Minimum ratio between a word's document frequencies in the two classes for it to be discriminative.
MIN_CONTRAST = 20
CALIBRATION_FOLDS = 4
# Candidate thresholds for calibration, in bytes saved per window.
THRESHOLDS = (2, 3, 4, 6, 8, 12, 16)
RIDGE_PENALTY = 0.1
WORDS_PER_TASK = 100_000

WORD_BYTES = build_byte_classes(rb"[A-Za-z0-9\x80-\xFF]")
# Zero codes appended to each window. The padding keeps it compressible, so zstandard never stores it raw.
TAIL_WORDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the two zstandard dictionaries. Shared words come last, at the same match distance in both."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: TextBuffer) -> pa.Array:
        """Return the bytes saved by the toxic dictionary over the ordinary one, for each window of each text."""
        words = _words(texts)
        offsets = offsets_of(-(-words.counts // WINDOW_WORDS))
        codes = np.zeros(offsets[-1] * WINDOW_WORDS, "<u8")
        codes[ranges(offsets[:-1] * WINDOW_WORDS, words.counts)] = words.hashes()
        windows = np.pad(codes.reshape(-1, WINDOW_WORDS), [(0, 0), (0, TAIL_WORDS)])
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(build_compressor(content).compress, windows)),
                np.int32,
                len(windows),
            )
            for content in (self.ordinary, self.toxic)
        )
        return lists(offsets, ordinary_sizes - toxic_sizes)


@dataclass(frozen=True)
class EvidenceThresholds:
    """The flagging `threshold`, the per-window penalty (`allowance`) and the log-length coefficient (`chance`)."""

    threshold: int
    allowance: float
    chance: float

    @classmethod
    def calibrated(
        cls, threshold: int, labels: np.ndarray, savings: np.ndarray, counts: np.ndarray
    ) -> EvidenceThresholds:
        """Calibrate from a histogram of window `counts` by label and bytes saved.

        The allowance is the geometric mean of the average toxic and ordinary savings. Each class is smoothed with one
        unflagged window and one at the modal flagged saving, to allow for false positives even if the sample has none.
        """
        flagged = savings * (savings >= threshold)
        modal_saving = max(
            np.bincount(flagged, counts * (flagged > 0), minlength=1).argmax(),
            threshold,
        )
        flagged = np.append(flagged, [0, modal_saving])
        ordinary, toxic = (
            np.append(counts * (labels == label), [1, 1]) for label in (0, 1)
        )
        ordinary_mean, toxic_mean = (
            np.average(flagged, weights=weights) for weights in (ordinary, toxic)
        )
        allowance = max(math.sqrt(ordinary_mean * toxic_mean), 1.5 * ordinary_mean)

        # The maximum passage score grows as log(length) / rate, where E[exp(rate * gain)] = 1 for ordinary windows.
        gains = flagged[ordinary > 0] - allowance
        log_probs = np.log(ordinary[ordinary > 0] / ordinary.sum())
        rates = np.geomspace(1e-3, 1e2, 2000)
        is_below_root = (
            np.logaddexp.reduce(np.outer(rates, gains) + log_probs, axis=1) < 0
        )
        return cls(threshold, allowance, 1 / rates[is_below_root].max(initial=rates[0]))

    def evidence(self, savings: pa.Array) -> np.ndarray:
        """Return the length-corrected maximum passage score for each list of window savings, floored at 0."""
        bytes_saved = savings.flatten().to_numpy()
        counts = savings.value_lengths().to_numpy()
        flagged = bytes_saved * (bytes_saved >= self.threshold)
        offsets = offsets_of(counts)
        scores = np.zeros(len(counts))
        for row in np.flatnonzero(sums(flagged, offsets)):
            prefix_sums = np.append(
                0, np.cumsum(flagged[offsets[row] : offsets[row + 1]] - self.allowance)
            )
            scores[row] = np.max(
                prefix_sums - np.minimum.accumulate(prefix_sums)
            ) - self.chance * math.log(counts[row])
        return np.maximum(scores, 0)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    bar: EvidenceThresholds
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
    ) -> ToxicityModel:
        """Train on a sample of at most `max_labels` documents that `labels` marks as `toxic` 0 or 1.

        Only the sample size limits the dictionary size. Calibration is cross-fitted: each document is scored with
        dictionaries trained without it or its near-duplicates. Null and unmatched labels are ignored, and duplicate
        ids count once. With no toxic examples, including on empty input, every score is below 0.5.
        """
        labelled = docs.select("doc_id", text_or_empty().alias("text"))
        labelled = labelled.join(sample_labels(labels, "toxic", max_labels), "doc_id")
        sample = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        profile = map_texts(
            _compute_text_profiles, "struct<family long, codes array<long>>"
        )
        fold = F.pmod(profile["family"], F.lit(CALIBRATION_FOLDS))
        sample = materialise_as_table(
            sample.select("label", "text", profile.alias("profile"), fold.alias("fold"))
        )

        *cross_fitted, dictionaries = _train_dictionaries(sample)
        folds = (
            sample.where(F.col("fold") == fold).select(
                "label", map_texts(pair.savings, "array<int>").alias("savings")
            )
            for fold, pair in enumerate(cross_fitted)
        )
        return cls(
            dictionaries, *_calibrate(materialise_as_table(union_by_name(folds)))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the whole `text` is toxic. No other column is used.

        Null and empty texts score the same as any text with no flagged windows. Rows are scored independently, so
        duplicate rows get the same score and empty input gives empty output.
        """
        return docs.withColumn("score", self._probability())

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged."""
        return docs.where(self._probability() < 0.5)

    def _probability(self) -> Column:
        def predict_proba(texts: TextBuffer) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_features(self.bar.evidence(self.dictionaries.savings(texts)))
                    @ self.weights
                )
            )

        return map_texts(predict_proba, "double")


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose match tables scale with the dictionary and are searched deeply, so no word is missed."""
    padding = b"\xff" * 16
    log_size = max(len(content).bit_length() + 1, 12)
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=log_size,
        hash_log=log_size,
        chain_log=log_size,
        search_log=4,
        min_match=6,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _words(texts: TextBuffer) -> WordSequences:
    return WordSequences.split(texts.lowered(), WORD_BYTES)


def _compute_text_profiles(texts: TextBuffer) -> pa.Array:
    """Compute each text's distinct word codes and its `family`, a MinHash that near-duplicates tend to share."""
    words = _words(texts)
    codes_by_text = np.split(words.hashes(), words.offsets[1:-1])
    minhashes = [
        rolling_hash(codes, min(5, len(codes))).min() if len(codes) else 0
        for codes in codes_by_text
    ]
    distinct_codes = pa.array(
        [np.unique(codes).view(np.int64) for codes in codes_by_text],
        pa.list_(pa.int64()),
    )
    return to_struct_array(
        family=np.array(minhashes, np.uint64).view(np.int64), codes=distinct_codes
    )


def _train_dictionaries(sample: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, then one on the full sample.

    Each word counts once per near-duplicate group (`family`). A word is discriminative if its frequency ratio
    reaches `MIN_CONTRAST` and its log-likelihood ratio exceeds the log of the sample size.
    """
    profiles = sample.select("label", "fold", "profile.*")
    class_sizes = dict(
        profiles.groupBy("label").agg(F.count_distinct("family")).collect()
    )
    num_toxic = class_sizes.get(True, 0) + 1
    num_ordinary = class_sizes.get(False, 0) + 1
    prior = num_toxic / (num_toxic + num_ordinary)
    held_out_folds = range(CALIBRATION_FOLDS + 1)

    def count_excluding_fold(fold: int) -> Column:
        is_train = F.col("fold") != fold
        toxic = F.count_if(is_train & F.col("label"))
        ordinary = F.count_if(is_train & ~F.col("label"))
        return F.struct(
            F.lit(fold).alias("left_out"),
            toxic.alias("toxic"),
            ordinary.alias("ordinary"),
        )

    def llr_term(count_col: str, class_prior: float) -> Column:
        return F.expr(
            f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (toxic + ordinary) / {class_prior}d))"
        )

    num_partitions = max(
        get_parallelism(sample),
        (profiles.agg(F.sum(F.size("codes"))).first()[0] or 0) // WORDS_PER_TASK,
    )
    occurrences = profiles.select(
        "label", "fold", "family", F.explode("codes").alias("code")
    )
    occurrences = occurrences.repartition(num_partitions, "code").distinct()
    counts = occurrences.groupBy("code").agg(
        F.array(*map(count_excluding_fold, held_out_folds)).alias("counts")
    )
    doc_freqs = F.col("toxic") / num_toxic, F.col("ordinary") / num_ordinary
    is_significant = llr_term("toxic", prior) + llr_term(
        "ordinary", 1 - prior
    ) > math.log(num_toxic + num_ordinary)
    is_discriminative = is_significant & (
        F.greatest(*doc_freqs) >= MIN_CONTRAST * F.least(*doc_freqs)
    )
    word_class = F.when(
        is_discriminative,
        F.when(doc_freqs[0] > doc_freqs[1], "toxic").otherwise("ordinary"),
    )
    word_class = word_class.when(F.least(*doc_freqs) >= COMMON_WORD_FRACTION, "both")
    selected = (
        counts.select("code", F.inline("counts"))
        .select("left_out", word_class.alias("owner"), "code")
        .dropna()
    )
    vocab_rows = (
        selected.groupBy("left_out", "owner")
        .agg(F.sort_array(F.collect_list("code")))
        .collect()
    )
    vocab = {
        (fold, word_class): np.array(codes, "<i8").tobytes()
        for fold, word_class, codes in vocab_rows
    }

    def build_content(fold: int, word_class: str) -> bytes:
        return vocab.get((fold, word_class), b"") + vocab.get((fold, "both"), b"")

    return [
        CompressionDictionaries(
            build_content(fold, "toxic"), build_content(fold, "ordinary")
        )
        for fold in held_out_folds
    ]


def _calibrate(savings_df: DataFrame) -> tuple[EvidenceThresholds, np.ndarray]:
    """Return the thresholds and logistic weights that predict `label` from `savings` with the lowest log loss.

    One ordinary example with zero evidence is added, so that the fit is defined for any sample.
    """
    histogram = (
        savings_df.selectExpr("int(label)", "explode(savings) AS saved")
        .groupBy("label", "saved")
        .count()
    )
    columns = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 3).T
    candidates = [
        EvidenceThresholds.calibrated(threshold, *columns) for threshold in THRESHOLDS
    ]

    @F.arrow_udf("array<double>")
    def compute_evidence(savings: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack([candidate.evidence(savings) for candidate in candidates])
        )

    examples = savings_df.select(
        F.array_prepend(compute_evidence("savings"), F.col("label").cast("double"))
    ).toArrow()
    labels, *evidence = np.array(
        [*examples[0].to_pylist(), [0] * (1 + len(candidates))]
    ).T
    fits = [_fit_logistic(_build_features(column), labels) for column in evidence]
    best = int(np.argmin([round(loss, 6) for loss, _ in fits]))
    return candidates[best], fits[best][1]


def _build_features(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge-penalised logistic regression with damped Newton steps and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        weights += (
            np.linalg.solve(
                hessian, features.T @ (labels - probs) - RIDGE_PENALTY * weights
            )
            / 2
        )
    logits = features @ weights
    return float(np.sum(np.logaddexp(0, logits) - labels * logits)), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
