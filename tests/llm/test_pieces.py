from __future__ import annotations

import random
import struct
from datetime import UTC, datetime
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import pieces, queries
from touchline.llm.corpus import PIECE_MODEL_FILE, VOCABULARY_FILE, tokenizer_file
from touchline.llm.piece_model import NORMAL, Piece, PieceModel
from touchline.llm.texts import TextBuffer

EDGE_CASE_FRAGMENTS = (
    *(
        "a",
        "aaa",
        "the",
        "ing",
        "1",
        "..",
        "=",
        "é",
        "中",
        "😀",
        "𐍈",
        "́",
        "\0",
        "�",
        "<s>",
        "</s>",
        "<0x41>",
    ),
    *(" ", "  ", " " * 15, "▁", "\n", "\t", "\r", " ", "　", "<unk>"),
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL_FILE)))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))


def test_report_matches_sentencepiece_library(spark, data_root, tmp_path, library):
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    docs = [*enumerate(sample_texts), *make_edge_case_documents(), (9100, " a▁b  ")]
    expected = []
    for doc_id, text in docs:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        values = doc_id, len(ids), *(sha256(value).hexdigest() for value in hash_inputs)
        expected.append(
            dict(zip(("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), values))
        )
    assert_same_rows(
        queries.piece_round_trip(spark, write_tables(tmp_path, documents=table(docs))),
        expected,
    )


def test_handles_whitespace_markers_unicode_and_long_words(library, model):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(10_000)
    ]
    texts += [
        f"a{chr(code)} {chr(code)}"
        for code in range(0, 0x20000, 7)
        if not 0xD800 <= code < 0xE000
    ]
    texts += [
        part * count + "x"
        for part in (" ", "-", "a", "ab", "中")
        for count in (*range(1, 40), 97, 1001)
    ]
    texts += [prose(rng, count).replace(" ", "") for count in (10, 20, 40, 20_000)]
    encoded = model.encode(TextBuffer.of(pa.array(texts)))
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(
        encoded.values, np.diff(encoded.offsets)
    ).to_pylist() == library.decode(library.encode(texts))


def test_decoding_arbitrary_ids_matches_sentencepiece_library(library, model):
    rng = random.Random(4)
    candidate_ids = [0, 1, 2, *map(library.piece_to_id, ("▁", "▁▁", "▁a", "a", "中"))]
    candidate_ids += [
        library.piece_to_id(f"<0x{value:02X}>")
        for value in b" A\xe2\x96\x81\xf0\x9f\xc0\xed\xa0\xff"
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 7)) for _ in range(20_000)]
    ids_array = pa.array(sequences)
    assert model.decode(
        ids_array.values, np.diff(ids_array.offsets)
    ).to_pylist() == list(map(library.decode, sequences))


def test_encoding_is_unaffected_by_small_blocks_and_word_cache_resets(
    spark, library, model
):
    rng = random.Random(5)
    docs = [
        (doc_id, "the " * 5 + prose(rng, rng.randint(0, 40))) for doc_id in range(400)
    ] + [(400, None)]
    encoded_df = pieces.encode(
        frame(spark, docs).coalesce(2), model, False, block_bytes=3000, table_bytes=0
    )
    assert dict(encoded_df.collect()) == {
        doc_id: library.encode(text or "") for doc_id, text in docs
    }


def test_word_table_caches_segmentations_until_full(model, monkeypatch):
    segmented_words = []
    original_segment = model.segment
    monkeypatch.setattr(
        model,
        "segment",
        lambda words: segmented_words.extend(words.to_pylist())
        or original_segment(words),
    )
    first_batch, second_batch = (
        pa.array(words, pa.large_binary())
        for words in ([b" a", b" bb", b" a"], [b" ccc", b" a"])
    )
    for max_bytes, expected in (1000, [b" a", b" bb", b" ccc"]), (
        10,
        [b" a", b" bb", b" ccc", b" a"],
    ):
        word_table = pieces.WordTable(model, max_bytes)
        assert [word_table.ids_of(batch) for batch in (first_batch, second_batch)] == [
            original_segment(first_batch),
            original_segment(second_batch),
        ]
        assert segmented_words == expected
        segmented_words.clear()


def test_handles_extra_columns_invalid_utf8_and_empty_input(spark, library, model):
    timestamp = datetime(2024, 5, 6, tzinfo=UTC)
    docs_df = with_conflicting_columns(
        frame(spark, [(1, "a")]), "token_ids", "block", "words", "_0"
    )
    docs_df = docs_df.withColumns(
        {"a.b": F.create_map(F.lit("k"), F.array(F.lit(1))), "at": F.lit(timestamp)}
    )
    assert_same_rows(
        pieces.encode(docs_df, model),
        docs_df.drop("text").withColumn("token_ids", F.lit([1, 264, 2])),
    )
    invalid_utf8_df = spark.sql("SELECT string(x'61FF') AS text")
    assert pieces.encode(invalid_utf8_df, model, False).collect() == [
        (library.encode("a�"),)
    ]
    assert pieces.encode(frame(spark, [(1, None)]), model).collect() == [(1, [1, 2])]
    assert pieces.decode(pieces.encode(frame(spark, []), model), model).collect() == []


def test_decode_handles_nulls_and_unknown_ids(spark, model):
    rows = [(1, None), (2, []), (3, [None, 264, 10**6, -1, 264])]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "",
        3: "a a",
    }


def test_rejects_cross_word_pieces_and_non_sentencepiece_files():
    with pytest.raises(ValueError, match="cross a whitespace marker"):
        PieceModel([Piece("of▁the", 0.0, NORMAL)])
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.load(tokenizer_file(VOCABULARY_FILE))
