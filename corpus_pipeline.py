"""Preprocess raw documents into training tokens using the `touchline.llm` operators.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including any extra ones. No stage flags null or empty text, null ids are passed
through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import encode
from touchline.llm.corpus import (
    load_default_vocabulary,
    read_documents,
    text_job,
    read_training_labels,
)
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.toxicity import ToxicityModel
from touchline.operators.frames import unique_column_name
from touchline.session import materialise_as_table
from touchline.sources.tables import Tables


@text_job
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`; duplicates get the same prediction."""
    return ToxicityModel.fit(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


@text_job
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


@text_job
def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


@text_job
def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows and updating `n_chars` where the text length changes."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(old_length_col, F.length("text")))
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.nullif(F.length("text"), F.col(old_length_col)), "n_chars"),
    ).drop(old_length_col)


@text_job
def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, replacing `text` with `token_ids` and `n_tokens` (overwritten if they already exist)."""
    encoded = encode(docs, load_default_vocabulary()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_copies),
    ("benchmark_decontamination", without_benchmark_passages),
    ("secret_scan", with_secrets_redacted),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_as_table(stage(spark, docs, sf_dir))
    return docs
