from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    apply_random_edits,
    frame,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.decontamination import drop_contaminated, find_contamination


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize_words(text)
        for start in range(max(1, len(item_words) - 9) if item_words else 0):
            item_ids_by_ngram[item_words[start : start + 10]].add(item_id)
    report = []
    for doc_id, text in docs:
        doc_words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - ngram_size + 1):
                if (
                    ngram := doc_words[start : start + ngram_size]
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        columns = (
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        report.append(
            dict(
                zip(
                    columns,
                    (
                        doc_id,
                        len(doc_words),
                        len(matched_positions),
                        len(matched_ids),
                        digest,
                        bool(matched_positions),
                    ),
                )
            )
        )
    return report


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    items = [
        (item_id, prose(rng, rng.choice([2, 3, 5, 9, 10, 11, 40])))
        for item_id in range(40)
    ]
    passages = [text for _, text in items]
    items += [
        (100, passages[0]),
        (100, passages[0]),
        (5, "Solo"),
        (None, passages[1]),
        (41, None),
        (42, "?!"),
    ]
    items += [
        (43, "la " * 30),
        (44, "a b c 1 2 3 4 x y z"),
        (45, make_edge_case_documents()[5][1][-200:]),
    ]
    docs = [
        (0, "a b c 1 2 9 4 x y z"),
        (1, "a b c 1 2"),
        (2, "3 4 x y z"),
        (3, "A, B; C_1-2\n3 4 X Y Z"),
        (4, "SOLO"),
    ]
    for doc_id in range(5, 200):
        parts = [
            apply_random_edits(rng, passage, rng.randint(0, 1))
            for passage in rng.sample(passages, rng.randint(0, 3))
        ]
        docs.append(
            (doc_id, rng.choice([" ", ". ", f" {prose(rng, 70)} "]).join(parts))
        )
    return docs + make_edge_case_documents(), items


def test_report_matches_brute_force(spark, tmp_path, planted):
    docs, items = planted
    expected = reference_contamination(docs, items)
    assert [row["contaminated"] for row in expected[:5]] == [
        False,
        False,
        False,
        True,
        True,
    ]
    data_dir = write_tables(
        tmp_path, documents=table(docs), benchmark=table(items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_multi_pass_results_match_single_pass(spark, planted):
    docs_df = with_conflicting_columns(
        frame(spark, planted[0]), "hits", "n_hit", "digest", "more_hits"
    )
    benchmark_df = frame(spark, planted[1], BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, pass_bytes=1500),
        find_contamination(docs_df, benchmark_df),
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = with_conflicting_columns(
        frame(spark, [(1, "it is the answer"), (2, "clean"), (3, None)]), "hits", "row"
    )
    clean_df = drop_contaminated(
        docs_df, frame(spark, [(7, "The answer!")], BENCHMARK_SCHEMA)
    )
    assert_same_rows(clean_df, docs_df.where("doc_id > 1"))


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = frame(spark, [(1, "two words")])
    benchmark_df = frame(spark, [(1, "words")], BENCHMARK_SCHEMA)
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, "two words", 2, [], 0)
    ]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
