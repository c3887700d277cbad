from __future__ import annotations

import math
import random
import re
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    frame,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
    rude,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.corpus import read_documents, is_held_out, read_training_labels
from touchline.llm.texts import TextBuffer, WordSequences
from touchline.llm.toxicity import ToxicityModel, build_compressor


@pytest.fixture(scope="module")
def model(spark, data_root) -> ToxicityModel:
    return ToxicityModel.fit(
        read_documents(spark, data_root / "sf0.1"),
        read_training_labels(spark, data_root / "sf0.1"),
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    """Return a function that scores texts with the model fitted on the dataset's training labels."""
    return lambda *texts: [
        row.score
        for row in model.score(frame(spark, enumerate(texts))).select("score").collect()
    ]


@pytest.fixture(scope="module")
def unseen_words(spark, data_root) -> tuple[list[str], list[str]]:
    """Return the words of the clean and toxic held-out documents, used to build long test texts."""
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet")).where(
        is_held_out()
    )
    docs = (
        read_documents(spark, data_root / "sf0.1")
        .join(labels, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    return tuple(
        " ".join(docs.text[docs.toxic == label].dropna()).split() for label in (0, 1)
    )


def test_fully_toxic_text_is_flagged_at_any_length(scores, unseen_words):
    _, toxic = unseen_words
    short_score, long_score, longest_score = scores(
        *(" ".join((toxic * 30)[:count]) for count in (20_000, 200_000, 1_000_000))
    )
    assert 0.99 < short_score <= long_score <= longest_score


def test_toxic_passage_in_clean_text_is_flagged(scores, unseen_words):
    clean, toxic = unseen_words
    texts = (
        " ".join(clean[:padding] + toxic[:300] + clean[padding : 2 * padding])
        for padding in (10_000, 100_000)
    )
    assert min(scores(*texts)) > 0.5


def test_repeated_toxic_passages_increase_score(scores, unseen_words):
    clean, toxic = unseen_words
    single_score, repeated_score = scores(
        " ".join(toxic[:128] + clean[:896] * 20),
        " ".join((toxic[:128] + clean[:896]) * 20),
    )
    assert repeated_score > max(single_score, 0.99)


def test_long_clean_texts_are_not_flagged(scores, unseen_words):
    clean, _ = unseen_words
    assert (
        max(
            scores(
                *(" ".join(clean[:count]) for count in (20_000, 200_000)),
                " ".join(clean * 4),
            )
        )
        < 0.5
    )


def test_scores_match_reference(model, scores, unseen_words):
    clean_compressor = build_compressor(model.dictionaries.ordinary)
    toxic_compressor = build_compressor(model.dictionaries.toxic)

    def reference_score(text: str) -> float:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        best_score = 0.0
        passage_score = 0.0
        windows = [words[start : start + 32] for start in range(0, len(words), 32)]
        for window in windows:
            hash_bytes = (
                WordSequences.split(TextBuffer.of(pa.array(window)))
                .hashes()
                .tobytes()
                .ljust(36 * 8, b"\0")
            )
            saved_bytes = len(clean_compressor.compress(hash_bytes)) - len(
                toxic_compressor.compress(hash_bytes)
            )
            passage_score = max(
                passage_score
                + saved_bytes * (saved_bytes >= model.bar.threshold)
                - model.bar.allowance,
                0,
            )
            best_score = max(
                best_score, passage_score - model.bar.chance * math.log(len(windows))
            )
        return 1 / (
            1 + math.exp(-model.weights[0] - model.weights[1] * math.log1p(best_score))
        )

    texts = [
        " ".join(words[50 * count : 51 * count])
        for words in unseen_words
        for count in range(0, 500, 13)
    ]
    assert scores(*texts) == pytest.approx(list(map(reference_score, texts)))


def test_both_dictionaries_are_needed(spark, model, unseen_words):
    docs_df = frame(
        spark,
        [(label, " ".join(words[:1000])) for label, words in enumerate(unseen_words)],
    )

    def get_retained_ids(**overrides: bytes) -> list[int]:
        ablated_model = replace(
            model, dictionaries=replace(model.dictionaries, **overrides)
        )
        return sorted(row.doc_id for row in ablated_model.drop_toxic(docs_df).collect())

    assert (
        get_retained_ids(),
        get_retained_ids(toxic=b""),
        get_retained_ids(ordinary=b""),
    ) == ([0], [0, 1], [])


def test_spurious_toxic_word_does_not_flag_long_clean_texts(spark):
    docs, labels = make_labelled_corpus()
    model = ToxicityModel.fit(
        frame(spark, docs), frame(spark, labels, LABELS_SCHEMA).where(~is_held_out())
    )
    assert len(model.dictionaries.toxic) - len(model.dictionaries.ordinary) > 8 * len(
        TOXIC_WORDS
    )
    texts = [
        (seed, prose(random.Random(seed), 60_000 * (1 + seed))) for seed in range(6)
    ]
    assert model.drop_toxic(frame(spark, texts)).count() == len(texts)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    report = queries.toxicity_scores(spark, data_root / "sf0.1").toPandas()
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.5)).all()
    )
    held_out = report[report.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs, labels = make_labelled_corpus()
    held_out_ids = {
        row.doc_id
        for row in frame(spark, labels, LABELS_SCHEMA).where(is_held_out()).collect()
    }
    flipped_labels = [
        (doc_id, quality, toxic ^ (doc_id in held_out_ids))
        for doc_id, quality, toxic in labels
    ]
    data_dirs = (
        write_tables(
            tmp_path_factory.mktemp("labels"),
            documents=table(docs),
            labels=table(rows, LABELS_SCHEMA),
        )
        for rows in (labels, flipped_labels)
    )
    assert_same_rows(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_flags_toxic_suffix_but_not_edge_case_documents(spark):
    rng, (docs, labels) = random.Random(13), make_labelled_corpus()
    labels += [
        (None, 1, 1),
        (9002, 1, 0),
        (9009, 1, 0),
        (9009, 1, 0),
        (9004, None, None),
        (123_456, 1, 1),
    ]
    model = ToxicityModel.fit(
        frame(spark, docs + make_edge_case_documents()),
        frame(spark, labels, LABELS_SCHEMA),
    )
    toxic_docs = [(1, rude(rng, 50)), (2, f"{prose(rng, 5000)} {rude(rng, 300)}")]
    docs_df = with_conflicting_columns(
        frame(spark, toxic_docs + make_edge_case_documents()), "score", "label"
    )
    assert_same_rows(
        model.drop_toxic(docs_df),
        with_conflicting_columns(
            frame(spark, make_edge_case_documents()), "score", "label"
        ),
    )
    assert [
        row.doc_id for row in model.score(docs_df).collect() if not 0 <= row.score < 0.5
    ] == [1, 2]


def test_model_fitted_without_labels_flags_nothing(spark):
    model = ToxicityModel.fit(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert model.drop_toxic(frame(spark, [(1, "anything"), (2, None)])).count() == 2
    assert model.score(frame(spark, [])).collect() == []
