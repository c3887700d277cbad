"""Queries that run each operator on a full table in a data directory, reporting counts and digests instead of text."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    alignment,
    bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    pieces,
    prefix_trie,
    quality,
    secret_scan,
    substring_dedup,
    toxicity,
    url_filter,
)
from touchline.llm.arrays import (
    offsets_of,
    slices_by_size,
    ranges,
    to_struct_array,
    sums,
)
from touchline.llm.context_mixing import ContextMixingModel
from touchline.llm.corpus import (
    PIECE_MODEL_FILE,
    VOCABULARY_FILE,
    load_default_vocabulary,
    read_documents,
    is_held_out,
    text_job,
    tokenizer_file,
    read_training_labels,
)
from touchline.llm.labels import in_fold
from touchline.llm.piece_model import PieceModel
from touchline.llm.texts import TextBuffer
from touchline.llm.unigrams import UnigramModel
from touchline.session import materialise_as_table
from touchline.sources.tables import Tables

# Default rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


@text_job
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = (
        bpe.Vocabulary.load(tokenizer_path)
        if tokenizer_path
        else load_default_vocabulary()
    )
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "token_ids"
    )
    return _build_round_trip_report(bpe.decode(encoded, vocabulary))


@text_job
def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: match counts and a digest for the base rules, and match spans for all rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


@text_job
def near_copy_groups(
    spark: SparkSession,
    data_dir: str,
    width: int = jaccard_join.SHINGLE_WORDS,
    percent: int = jaccard_join.PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by the Jaccard similarity of its word shingles.

    `count_links` adds each document's edge count, which requires verifying every pair within a cluster.
    """
    return jaccard_join.jaccard_components(
        read_documents(spark, data_dir), width, percent, count_links
    )


@text_job
def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and digest of those items."""
    matches = decontamination.find_contamination(
        read_documents(spark, data_dir), Tables(spark, data_dir)["benchmark"], window
    )
    item_ids = F.sort_array(
        F.array_distinct(F.array_compact(F.col("hits.item_id").cast("array<string>")))
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


@text_job
def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substring_dedup.WINDOW_WORDS
) -> DataFrame:
    """Report how many words substring deduplication removes from each document, with a digest of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def group_near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = embedding_dedup.THRESHOLD
) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, its edge count and whether it is kept."""
    return embedding_dedup.embedding_components(
        Tables(spark, data_dir)["embeddings"], threshold
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return the matching URL rule and verdict for each page. `rules_path` loads custom rules from Parquet."""
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        default_rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
        rules = (
            spark.range(1, numPartitions=1)
            .select(F.inline(default_rules))
            .toDF("verdict", "host", "path")
        )
    pages = Tables(spark, data_dir)["pages"].select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


@text_job
def quality_resampling(
    spark: SparkSession, data_dir: str, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag a weighted sample.

    A fifth of the labels is held out. `share` defaults to the fraction of training labels that are high quality.
    """
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    if share is None:
        share = labels.agg(F.expr("coalesce(avg(int(quality = 1)), 1)")).first()[0]
    weighted_docs = quality.ImportanceModel.fit(docs, labels).weigh(docs)
    report = weighted_docs.select(
        "doc_id", is_held_out().alias("held_out"), "n_features", "log_weight"
    )
    return quality.importance_resample(report, share, seed)


@text_job
def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labels: int = toxicity.MAX_LABELS
) -> DataFrame:
    """Return each document's toxicity probability from a model trained with a fifth of the labels held out."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.ToxicityModel.fit(
        docs, read_training_labels(spark, data_dir), max_labels
    ).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


@text_job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing and unigram log probabilities, with a seventh of documents held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    training = docs.where("NOT held_out")
    scored = UnigramModel.fit(training).score(
        ContextMixingModel.fit(training).score(docs)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


@text_job
def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model = PieceModel.load(model_path or tokenizer_file(PIECE_MODEL_FILE))
    encoded = pieces.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return _build_round_trip_report(pieces.decode(encoded, model))


@text_job
def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens, and score the alignment links by corpus frequency."""
    vocabulary = bpe.Vocabulary.load(
        tokenizer_path or tokenizer_file(VOCABULARY_FILE), special_tokens=False
    )
    model = PieceModel.load(model_path or tokenizer_file(PIECE_MODEL_FILE))
    encoded = alignment.encode_both(
        read_documents(spark, data_dir), vocabulary, model
    ).select("doc_id", "a_ids", "b_ids")
    encoded = materialise_as_table(encoded)
    summary_udf = F.arrow_udf(
        _summarise_groups,
        "struct<n_a long, n_b long, n_groups long, groups_sha256 string>",
    )
    summarised = alignment.with_groups(encoded, vocabulary, model).withColumn(
        "groups", summary_udf("groups")
    )
    scored = (
        alignment.LinkCounts.fit(encoded, vocabulary, model)
        .score(summarised)
        .select("*", "groups.*")
    )
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", *alignment.STAT_COLUMNS, "groups_sha256"
    )


def conversation_trie(
    spark: SparkSession, data_dir: str, block_turns: int = prefix_trie.BLOCK_TURNS
) -> DataFrame:
    """Report each distinct conversation prefix, the conversations that share it and the text saved by sharing it."""
    turns = prefix_trie.ordered_turns(Tables(spark, data_dir)["conversations"])
    return prefix_trie.PrefixTrie.of(turns, block_turns).report()


def _build_round_trip_report(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _summarise_groups(column: pa.Array) -> pa.Array:
    """Return each row's token and group counts, and a digest of its groups serialised as `a1,a2|b1;a3|b2,b3`.

    The digest is an empty string for rows with no groups.
    """
    group_offsets = offsets_of(column.value_lengths().to_numpy())
    a_lists, b_lists = column.flatten().flatten()
    n_a, n_b = (
        sums(side.value_lengths().to_numpy(), group_offsets)
        for side in (a_lists, b_lists)
    )
    n_ids = 1 + max(pc.max(side.flatten()).as_py() or 0 for side in (a_lists, b_lists))
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    digests = []
    delimited_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, "", delimiter) for delimiter in ",|;"]
    )
    for rows in slices_by_size(n_a + n_b, alignment.TOKENS_PER_BATCH):
        a_batch, b_batch = (
            side[group_offsets[rows.start] : group_offsets[rows.stop]]
            for side in (a_lists, b_lists)
        )
        a_sizes = a_batch.value_lengths().to_numpy()
        b_sizes = b_batch.value_lengths().to_numpy()
        starts = offsets_of(a_sizes + b_sizes)
        indices = np.empty(starts[-1], np.int32)
        b_starts = starts[:-1] + a_sizes
        indices[ranges(starts[:-1], a_sizes)], indices[ranges(b_starts, b_sizes)] = (
            a_batch.flatten(),
            b_batch.flatten(),
        )
        indices[b_starts - 1] += n_ids
        indices[starts[1:] - 1] += 2 * n_ids
        buffer = TextBuffer.of(delimited_ids.take(indices))
        offsets = offsets_of(n_a[rows] + n_b[rows]).tolist()
        for serialised in map(buffer.between, offsets, offsets[1:]):
            digests.append(
                hashlib.sha256(serialised[:-1]).hexdigest() if serialised else ""
            )
    return to_struct_array(
        n_a=n_a,
        n_b=n_b,
        n_groups=np.diff(group_offsets),
        groups_sha256=pa.array(digests, pa.string()),
    )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy()
    offsets = token_ids.offsets.to_numpy()
    digests = [
        hashlib.sha256(ids[start:end].astype("<u4")).hexdigest()
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(digests, pa.string())
