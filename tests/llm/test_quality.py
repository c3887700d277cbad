from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    LABELS_SCHEMA,
    frame,
    make_labelled_corpus,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.arrays import rolling_hash
from touchline.llm.labels import sample_labels
from touchline.llm.quality import BUCKETS, ImportanceModel, importance_resample
from touchline.llm.texts import TextBuffer, WordSequences


def test_selects_high_quality_held_out_documents(spark, data_root):
    report_pdf = queries.quality_resampling(spark, data_root / "sf0.1").toPandas()
    assert sorted(report_pdf.draw) == list(range(1, len(report_pdf) + 1))
    held_out_pdf = report_pdf[report_pdf.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    selection_rates = held_out_pdf.groupby("quality").selected.mean()
    assert selection_rates[1] > 0.93 and selection_rates[0] < 0.4


def test_resampling_matches_brute_force(spark, tmp_path):
    docs, labels = make_labelled_corpus()
    docs, labels = [*docs, (300, None), (301, "A, b!?")], [
        (doc_id, toxic, 0) for doc_id, _, toxic in labels
    ]

    def hash_features(text: str | None) -> list[int]:
        words = re.findall(
            rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+", (text or "").encode().lower()
        )
        unigram_hashes = WordSequences.split(
            TextBuffer.of(pa.array(words, pa.binary()))
        ).hashes()
        bigram_hashes = [
            rolling_hash(np.array(pair), 2)[0] for pair in pairwise(unigram_hashes)
        ]
        return [
            (int(value) >> 32) * BUCKETS >> 32
            for value in (*unigram_hashes, *bigram_hashes)
        ]

    def gumbel_noise(doc_id: int) -> float:
        id_hash = xxhash.xxh64_intdigest(
            struct.pack("<q", doc_id), xxhash.xxh64_intdigest(b"gumbel 0", 42)
        )
        return -math.log(-math.log(id_hash % 2**53 / 2**53))

    features = {doc_id: hash_features(text) for doc_id, text in docs}
    training_labels = {
        doc_id: quality
        for doc_id, quality, _ in labels
        if zlib.crc32(str(doc_id).encode()) % 5
    }
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket
        for doc_id, quality in training_labels.items()
        if quality
        for bucket in features[doc_id]
    )
    raw_probs = (np.array([raw_counts[bucket] for bucket in range(BUCKETS)]) + 1) / (
        raw_counts.total() + BUCKETS
    )
    target_probs = (
        [target_counts[bucket] for bucket in range(BUCKETS)] + BUCKETS * raw_probs
    ) / (target_counts.total() + BUCKETS)
    log_weights = {
        doc_id: float(np.log(target_probs / raw_probs)[buckets].sum())
        for doc_id, buckets in features.items()
    }
    ranked_ids = sorted(
        log_weights, key=lambda doc_id: -log_weights[doc_id] - gumbel_noise(doc_id)
    )
    sample_size = round(np.mean(list(training_labels.values())) * len(docs))
    expected = [
        {
            "doc_id": doc_id,
            "log_weight": log_weights[doc_id],
            "draw": rank,
            "selected": rank <= sample_size,
        }
        for rank, doc_id in enumerate(ranked_ids, 1)
    ]
    data_dir = write_tables(
        tmp_path, documents=table(docs), labels=table(labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        queries.quality_resampling(spark, data_dir).drop("held_out", "n_features"),
        expected,
    )


def test_weights_are_ratios_of_smoothed_counts(spark):
    docs_df = frame(spark, [(1, "A b"), (2, "a!"), (3, None)])
    num_buckets = 1000
    model = ImportanceModel.fit(
        docs_df, frame(spark, [(1, 1, 0), (2, 0, 0)], LABELS_SCHEMA), num_buckets
    )

    def log_ratio(target_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (6 + num_buckets)
        return math.log(
            (target_count + num_buckets * raw_prob) / (3 + num_buckets) / raw_prob
        )

    expected = [
        {
            "doc_id": 1,
            "n_features": 3,
            "log_weight": log_ratio(1, 2) + 2 * log_ratio(1, 1),
        },
        {
            "doc_id": 2,
            "n_features": 3,
            "log_weight": log_ratio(1, 2) + 2 * log_ratio(0, 1),
        },
        {"doc_id": 3, "n_features": 0, "log_weight": 0.0},
    ]
    assert_same_rows(model.weigh(docs_df).drop("text"), expected)


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_df = importance_resample(weighted_df, 0.03).where("selected")
    assert sampled_df.count() == 1800
    assert abs(sampled_df.agg(F.expr("avg(doc_id % 2)")).first()[0] - 0.75) < 0.04
    assert_same_rows(
        importance_resample(weighted_df.repartition(3), 0.03).where("selected"),
        sampled_df,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        frame(spark, make_edge_case_documents()),
        "log_weight",
        "draw",
        "label",
        "row",
        "_range",
    )
    labels_df = frame(
        spark,
        [(9009, 1, 0), (9009, 0, 0), (None, 1, 1), (9004, None, None), (77, 1, 0)],
        LABELS_SCHEMA,
    )
    result_pdf = importance_resample(
        ImportanceModel.fit(docs_df, labels_df).weigh(docs_df).drop("text"), 0.5
    ).toPandas()
    assert (
        len(result_pdf) == 16
        and result_pdf.selected.sum() == 8
        and result_pdf.log_weight.map(math.isfinite).all()
    )
    assert (result_pdf[["label", "row", "_range"]] == "mine").all(axis=None)


def test_label_sample_size_is_bounded(spark):
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert 150 < sample_labels(labels_df, "quality", 200).count() <= 200


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=table([]), labels=table([], LABELS_SCHEMA)
    )
    assert queries.quality_resampling(spark, data_dir).collect() == []
