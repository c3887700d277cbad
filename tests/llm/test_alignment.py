from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.alignment import (
    ID_BITS,
    ID_MASK,
    LinkCounts,
    encode_both,
    with_groups,
)
from touchline.llm.bpe import Vocabulary
from touchline.llm.corpus import PIECE_MODEL_FILE, VOCABULARY_FILE, tokenizer_file
from touchline.llm.piece_model import PieceModel
from touchline.session import materialise_as_table

TEXT_FRAGMENTS = (
    "a",
    "aa",
    "xx",
    "the",
    "'s",
    "12",
    "--",
    "==",
    "é",
    "中",
    "𐍈",
    "\0",
    " ",
    "  ",
    "\n",
    "<s>",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def tokenizers() -> tuple[Vocabulary, PieceModel]:
    vocabulary = Vocabulary.load(tokenizer_file(VOCABULARY_FILE), special_tokens=False)
    return vocabulary, PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))


def reference_token_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    """Build aligned token groups with the two reference libraries. A byte-level token has one character per byte."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_file(VOCABULARY_FILE)))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL_FILE))
    )

    def piece_to_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_tokens(text: str) -> list[tuple[list[int], list[int]]]:
        a_encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        if b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        end_offsets = [
            list(accumulate(map(len, tokens)))
            for tokens in (a_encoding.tokens, map(piece_to_bytes, b_ids))
        ]
        shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        groups = [([], []) for _ in shared_boundaries]
        for side, ids in enumerate((a_encoding.ids, b_ids)):
            group_index = 0
            for token_id, end in zip(ids, end_offsets[side]):
                groups[group_index][side].append(token_id)
                group_index += end == shared_boundaries[group_index]
        return groups

    return [align_tokens(text or "") for text in texts]


def links_of(groups: list[tuple[list[int], list[int]]]) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for a_id, a_count in Counter(a_ids).items():
            links.update(
                {
                    (a_id, b_id): a_count * b_count
                    for b_id, b_count in Counter(b_ids).items()
                }
            )
    return links


def reference_alignment(docs: list[tuple]) -> tuple[list[dict], list[dict]]:
    """Return the expected per-document report and token pair counts."""
    groups_per_doc = reference_token_groups([text for _, text in docs])
    links_per_doc = list(map(links_of, groups_per_doc))
    counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = []
    for (doc_id, _), groups, links in zip(docs, groups_per_doc, links_per_doc):
        serialised_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        report.append(
            {
                "doc_id": doc_id,
                "n_a": sum(len(a_ids) for a_ids, _ in groups),
                "n_b": sum(len(b_ids) for _, b_ids in groups),
                "n_groups": len(groups),
                "n_links": sum(len(a_ids) * len(b_ids) for a_ids, b_ids in groups),
                "n_best": sum(
                    occurrences
                    for pair, occurrences in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                "count_sum": sum(
                    occurrences * counts[pair] for pair, occurrences in links.items()
                ),
                "groups_sha256": serialised_groups
                and sha256(serialised_groups.encode()).hexdigest(),
            }
        )
    pairs = [
        dict(a_id=a, b_id=b, count=count, is_best=count == max_counts[a])
        for (a, b), count in counts.items()
    ]
    return report, pairs


def test_report_matches_brute_force(spark, data_root, tmp_path):
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    docs = [
        *enumerate(sample_texts),
        *make_edge_case_documents(),
        (9100, "a ▁ marker"),
        (9101, "<|endoftext|> <s>"),
    ]
    # The two tokenizers share no token boundary inside this text.
    docs.append((9102, "er" * 20_000))
    expected, _ = reference_alignment(docs)
    assert max(row["n_links"] for row in expected) > 10**8
    assert_same_rows(
        queries.tokenizer_alignment(
            spark, write_tables(tmp_path, documents=table(docs))
        ),
        expected,
    )


def test_rare_pairs_are_joined_and_identical_token_pairs_are_not_shuffled(
    spark, tokenizers
):
    rng = random.Random(6)
    docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))))
        for doc_id in range(2000)
    ]
    expected_report, expected_pairs = reference_alignment(docs)
    encoded_df = materialise_as_table(
        encode_both(frame(spark, docs).repartition(3), *tokenizers).drop("text")
    )
    counts = LinkCounts.fit(encoded_df, *tokenizers)
    assert_same_rows(counts.table(), expected_pairs)
    identical_token_ids = counts.token_bytes.twins
    assert counts.twin_counts.any()
    assert not any(
        identical_token_ids[key >> ID_BITS] == key & ID_MASK
        for key, _ in counts.irregular.collect()
    )
    for frequent_pairs in (0, 40):
        scored_df = counts.score(encoded_df, frequent_pairs)
        assert_same_rows(
            scored_df,
            [
                {name: row[name] for name in scored_df.columns}
                for row in expected_report
            ],
        )


def test_handles_conflicting_columns_unseen_pairs_invalid_utf8_and_empty_input(
    spark, tokenizers
):
    empty_df = encode_both(frame(spark, []), *tokenizers)
    counts = LinkCounts.fit(empty_df, *tokenizers)
    assert counts.score(empty_df).collect() == counts.table().collect() == []
    docs_df = with_conflicting_columns(
        frame(spark, [(1, "a 12")]), "a_ids", "n_links", "fields", "groups"
    )
    encoded_df = encode_both(docs_df, *tokenizers)
    assert with_groups(encoded_df, *tokenizers).first().groups == [
        ([257], [264]),
        ([1105], [28705, 28740, 28750]),
    ]
    assert counts.score(encoded_df).collect() == [(1, "a 12", "mine", "mine", 4, 0, 0)]
    invalid_utf8_df = encode_both(
        spark.sql("SELECT string(x'61FF') AS text"), *tokenizers
    ).drop("text")
    unalignable_df = invalid_utf8_df.union(spark.sql("SELECT NULL, NULL"))
    assert (
        with_groups(unalignable_df, *tokenizers).select("groups").collect()
        == [([],)] * 2
    )
