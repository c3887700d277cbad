from __future__ import annotations

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import bpe, queries
from touchline.llm.corpus import load_default_vocabulary
from touchline.llm.texts import TextBuffer

EDGE_CASE_FRAGMENTS = (
    *(
        "'",
        "s",
        "S",
        "t",
        "re",
        "ll",
        "a",
        "aaa",
        "1",
        "٣",
        "½",
        "!",
        "..",
        "é",
        "中",
        "😀",
        "\u0301",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


def test_report_matches_tokenizers_library(spark, data_root, tmp_path, library):
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    docs = [*enumerate(sample_texts), *make_edge_case_documents()]
    expected = []
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        values = doc_id, len(ids), *(sha256(value).hexdigest() for value in hash_inputs)
        expected.append(
            dict(zip(("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), values))
        )
    assert_same_rows(
        queries.bpe_round_trip(spark, write_tables(tmp_path, documents=table(docs))),
        expected,
    )


def test_round_trips_whitespace_contractions_special_tokens_and_unicode(
    library, vocabulary
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(10_000)
    ]
    characters = [
        chr(code)
        for code in (*range(0x300), *range(0x300, 0x20000, 13))
        if not 0xD800 <= code < 0xE000
    ]
    texts += [f"a {character}'s 1{character}" for character in characters]
    encoded = vocabulary.encode(TextBuffer.of(pa.array(texts)))
    assert encoded.to_pylist() == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        vocabulary.decode(encoded.values, np.diff(encoded.offsets)).to_pylist() == texts
    )


def test_splits_words_between_bytes_that_share_no_token():
    token_to_id = {bytes([value]): value for value in range(256)} | {
        b"ab": 256,
        b"abc": 257,
    }
    vocabulary = bpe.Vocabulary(token_to_id, [(b"a", b"b"), (b"ab", b"c")], {})
    texts = TextBuffer.of(pa.array(["abcabbc"]))
    assert vocabulary.fragment_bounds(texts).tolist() == [0, 3, 5, 7]
    assert vocabulary.encode(texts).to_pylist() == [[257, 256, ord("b"), ord("c")]]


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark, library, vocabulary):
    partial_emoji_ids = library.encode("😀").ids[:1]
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, 10**6, -1, 65]),
        (4, [*partial_emoji_ids, 64, 50256]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "",
        3: "ab",
        4: "\ufffda<|endoftext|>",
    }


def test_handles_conflicting_columns_and_empty_input(spark, vocabulary):
    docs_df = with_conflicting_columns(frame(spark, [(1, "a")]), "token_ids", "extra")
    assert bpe.encode(docs_df, vocabulary).collect() == [(1, "a", [64], "mine")]
    assert (
        bpe.decode(bpe.encode(frame(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
