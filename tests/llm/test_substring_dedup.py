from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.samples import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from touchline.llm import parcels, queries
from touchline.llm.plain_sql import REPEATED_PASSAGES_SQL
from touchline.llm.substring_dedup import SEGMENT_DTYPE, remove_duplicate_substrings


def reference_substring_dedup(docs: list[tuple], window: int) -> list[dict]:
    first_seen, report = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed = tuple((text or "").encode().split()), set()
        for start in range(len(words) - window + 1):
            if first_seen.setdefault(
                words[start : start + window], (doc_id, start)
            ) != (doc_id, start):
                removed.update(range(start, start + window))
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        report.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "kept_text": kept_text,
            }
        )
    return report


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with a boilerplate line, passages near the window size, duplicates, and whitespace/case variants."""
    rng = random.Random(12)
    boilerplate = prose(rng, 12)
    passages = [prose(rng, count) for count in (19, 20, 21, 60, 300)]
    texts = [
        f"{prose(rng, rng.randint(0, 30))} {boilerplate} {prose(rng, rng.randint(0, 30))}"
        for _ in range(300)
    ]
    texts += [
        f"{prose(rng, 3)}\n{apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))}"
        for _ in range(100)
    ]
    texts += [passages[3]] * 150 + [
        passages[3].upper(),
        passages[3].replace(" ", " \t\n"),
        f"{prose(rng, 25)} " * 3,
    ]
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts))


def test_repeated_passages_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        run_duckdb_query(REPEATED_PASSAGES_SQL, data_dir),
    )


def test_edge_cases_match_reference(spark, corpus):
    docs = corpus + make_edge_case_documents()
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(frame(spark, docs), "doc", "variant", "removed")
    )
    assert_same_rows(deduped_df.drop("removed"), reference_substring_dedup(docs, 20))


@pytest.mark.parametrize("window", [20, 3])
def test_small_buckets_with_hot_minimisers_match_reference(spark, corpus, window):
    deduped_df = remove_duplicate_substrings(
        frame(spark, corpus).repartition(5), window, bucket_bytes=20_000
    )
    assert_same_rows(
        deduped_df.drop("removed"), reference_substring_dedup(corpus, window)
    )


@pytest.mark.parametrize("line_words", [8, 18])
def test_boilerplate_line_does_not_skew_buckets(spark, monkeypatch, line_words):
    rng, bucket_sizes = random.Random(13), Counter()
    boilerplate = prose(rng, line_words)
    rows = [
        (doc_id, f"{prose(rng, 15)} {boilerplate} {prose(rng, 15)}")
        for doc_id in range(3000)
    ]
    docs_df = frame(spark, rows)
    original_repartition = type(docs_df).repartitionById

    def repartition_spy(df, *args):
        arrow_table = df.toArrow()
        for row, bucket in enumerate(arrow_table["bucket"].to_pylist()):
            bucket_sizes[bucket] += parcels.unpack_records(
                arrow_table["records"][row : row + 1], SEGMENT_DTYPE
            )["size"].sum()
        return original_repartition(df, *args)

    monkeypatch.setattr(type(docs_df), "repartitionById", repartition_spy)
    assert_same_rows(
        remove_duplicate_substrings(docs_df, bucket_bytes=150_000).drop("removed"),
        reference_substring_dedup(rows, 20),
    )
    assert 0 < max(bucket_sizes.values()) < 2 * 150_000


def test_removed_ranges_are_merged(spark):
    deduped_df = remove_duplicate_substrings(
        frame(spark, [(2, "a b c d x c d"), (1, "a b c d")]), window=2
    ).orderBy("doc_id")
    assert deduped_df.collect() == [
        (1, 4, 0, "a b c d", []),
        (2, 7, 6, "x", [(0, 4), (5, 7)]),
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(frame(spark, [])).collect() == []
