from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    apply_random_edits,
    frame,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
    rude,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm.bpe import decode
from touchline.llm.corpus import load_default_vocabulary


def make_documents_table(docs: list[tuple]) -> pa.Table:
    """Build a documents table with `n_chars`, an all-null column, and columns that collide with the stages' internal ones."""
    docs_table = table(docs)
    docs_table = docs_table.append_column(
        "n_chars", pc.utf8_length(docs_table["text"]).cast(pa.int64())
    )
    docs_table = docs_table.append_column("lang", pa.nulls(len(docs), pa.string()))
    for name in ("score", "digest", "row", "hits", "secrets", "length_before"):
        docs_table = docs_table.append_column(
            name, pa.array(["mine"] * len(docs), pa.string())
        )
    return docs_table


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng, (docs, labels) = random.Random(16), make_labelled_corpus()
    benchmark_text = prose(rng, 30)
    edge_cases = make_edge_case_documents()
    docs_to_drop = [
        (400, rude(rng, 90)),
        (401, apply_random_edits(rng, docs[1][1], 1)),
        (402, docs[2][1]),
        (403, f"See: {benchmark_text}."),
    ]
    # The password is a dummy value for this test.
    secret_doc = (404, "my password=made-up-for-the-test.")
    redacted_doc = (404, "my password=[REDACTED]")
    tables = {
        "labels": table(labels, LABELS_SCHEMA),
        "benchmark": table([(1, benchmark_text)], BENCHMARK_SCHEMA),
    }
    data_dir = write_tables(
        tmp_path,
        documents=make_documents_table([*docs, *docs_to_drop, secret_doc, *edge_cases]),
        **tables,
    )

    null_id_duplicate = (None, dict(edge_cases)[2**62])
    expected_docs = (
        [doc for doc in docs if doc[0] % 5]
        + [redacted_doc]
        + [doc for doc in set(edge_cases) if doc != null_id_duplicate]
    )
    expected = make_documents_table(expected_docs)
    expected = expected.set_column(1, "text", expected["text"].fill_null(""))
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        decode(tokens_df, load_default_vocabulary()).drop("token_ids", "n_tokens"),
        expected,
    )


def test_tokenization_stage_overwrites_existing_output_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        frame(spark, [(1, "a"), (1, "a"), (None, None)]),
        "token_ids",
        "n_tokens",
        "extra",
    )
    tokens_df = corpus_pipeline.as_tokens(spark, docs_df, tmp_path).select(
        "doc_id", "token_ids", "n_tokens", "extra"
    )
    assert tokens_df.collect() == [
        (1, [64], 1, "mine"),
        (1, [64], 1, "mine"),
        (None, [], 0, "mine"),
    ]


def test_stages_preserve_schema_for_empty_input(spark, tmp_path):
    tables = {
        "documents": make_documents_table([]),
        "labels": table([], LABELS_SCHEMA),
        "benchmark": table([], BENCHMARK_SCHEMA),
    }
    data_dir = write_tables(tmp_path, **tables)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, tokens_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and tokens_df.isEmpty()
    )
