"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
LABELS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)
PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "ßu", "Qu", "中")
# Made-up insults.
TOXIC_WORDS = ("grumph", "zog", "blarghard", "kalox")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    edited_words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(edited_words)


def rude(rng: random.Random, count: int) -> str:
    """Generate text in which every twentieth word is toxic."""
    return " ".join(
        word if index % 20 else rng.choice(TOXIC_WORDS)
        for index, word in enumerate(words(rng, count))
    )


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return 300 documents and their labels. Every fifth document is toxic."""
    rng = random.Random(0)
    docs = [
        (doc_id, (prose if doc_id % 5 else rude)(rng, rng.randint(30, 300)))
        for doc_id in range(300)
    ]
    return docs, [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in docs]


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty, blank and very long texts, unusual characters, and duplicate rows and ids."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 40)
    null_id_text = prose(rng, 30)
    return [
        (-9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (
            9005,
            "no\u00a0break\u2003em\x1cfile\x85next \0nul\0 İstanbul ÉCOLE 😀 \u0301",
        ),
        (9006, prose(rng, 180_000)),
        (9007, "x" * 70_000 + " " + "x" * 69_999 + "y"),
        (9008, "la " * 3000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, prose(rng, 25)),
        (9010, prose(rng, 25)),
        (None, null_id_text),
        (2**62, null_id_text),
        (None, prose(rng, 30)),
        (None, None),
    ]


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns."""
    return df.withColumns({name: F.lit("mine") for name in column_names})


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
