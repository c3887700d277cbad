"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so the text can be split between
them. Combined with the pre-tokenizer's boundaries, this yields short, frequently repeated fragments. Fragments
are deduplicated within each block, encoded independently and concatenated. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lists, offsets_of, slices_by_size, ranges, sums
from touchline.llm.merging import MergeRules
from touchline.llm.pretokens import PreTokenizer
from touchline.llm.texts import BLOCK_BYTES, TextBuffer, map_texts

# Larger blocks deduplicate more fragments, but encoding a block takes about 50x its size in memory.
ENCODING_BLOCK_BYTES = 1 << 19

# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into `token_ids`, matching the tokenizers library with no extra tokens added.

    Special tokens in the text map to their ids. Null or empty text yields no ids. Rows are encoded independently,
    so duplicate rows get identical ids and empty input gives empty output. Other columns pass through, and an
    existing `token_ids` column is replaced.
    """
    token_ids = map_texts(
        vocabulary.encode, "array<int>", ENCODING_BLOCK_BYTES, feeds_python=True
    )
    return docs.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(column: pa.Array) -> pa.Array:
        counts = pc.list_value_length(column).fill_null(0).to_numpy()
        blocks = slices_by_size(counts + 1, BLOCK_BYTES // 4)
        return pa.concat_arrays(
            [vocabulary.decode(column[rows].flatten(), counts[rows]) for rows in blocks]
        )

    return encoded_df.withColumn(
        "text", F.arrow_udf(decode_batch, "string")("token_ids")
    )


class Vocabulary:
    """Token bytes (`spellings`) and merge rules of a byte-level BPE tokenizer. Size is independent of the corpus."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_ids: dict[bytes, int],
    ):
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *special_ids.items())
        }
        self._size = max(id_to_token) + 1
        self.spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(self._size + 1)], pa.large_binary()
        )
        self._byte_ids = np.array([ids[bytes([value])] for value in range(256)])
        self._merges = MergeRules(
            [(ids[a], ids[b], ids[a + b], rank) for rank, (a, b) in enumerate(merges)]
        )
        self._special = special_ids
        self._pre_tokenizer = PreTokenizer()

        tokens = TextBuffer.of(pa.array(ids.keys(), pa.binary()))
        self._forces_cut = np.ones(1 << 16, bool)
        self._forces_cut[
            tokens.grams(2)[ranges(tokens.offsets[:-1], tokens.sizes - 1)]
        ] = False

    @classmethod
    def load(cls, path: str | Path, special_tokens: bool = True) -> Vocabulary:
        """Load a tokenizers library JSON file. Raise ValueError unless it is plain byte-level BPE.

        If `special_tokens` is false, special tokens are treated as ordinary text.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        to_latin1 = dict(enumerate(non_printable, 0x100))
        token_bytes = {
            token: token.translate(to_latin1).encode("latin-1")
            for token in spec["model"]["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in spec["model"]["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            {
                token["content"].encode(): token["id"]
                for token in spec["added_tokens"]
                if special_tokens
            },
        )

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Return the token ids for each text."""
        bounds = self.fragment_bounds(texts)
        fragments = TextBuffer(texts.padded, bounds).column().dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return lists(
            encoded.offsets.to_numpy()[np.searchsorted(bounds, texts.offsets)],
            encoded.values,
        )

    def decode(self, ids: pa.Array, counts: np.ndarray) -> pa.Array:
        """Decode flattened token ids into one string per sequence, with sequence lengths given by `counts`."""
        ids = ids.fill_null(-1).to_numpy()
        tokens = TextBuffer.of(
            self.spellings.take(
                np.where((ids >= 0) & (ids < self._size), ids, self._size)
            )
        )
        texts = TextBuffer(tokens.padded, tokens.offsets[offsets_of(counts)])
        return pa.array(
            [texts[row].decode(errors="replace") for row in range(len(texts))],
            pa.string(),
        )

    def fragment_bounds(self, texts: TextBuffer) -> np.ndarray:
        """Return the byte offsets that no token can span."""
        starts, ends = self._special_spans(texts)
        is_boundary = self._pre_tokenizer.cuts(
            texts, np.unique(np.concatenate([texts.offsets, starts, ends]))
        )
        is_boundary[1:] |= self._forces_cut[texts.grams(2)[: len(is_boundary) - 1]]
        is_boundary[ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: TextBuffer) -> np.ndarray:
        """Return the start and end offsets of the special tokens in the texts."""
        found_tokens = sorted(
            (token for token in self._special if token in texts.padded),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        text_bounds = zip(texts.offsets, texts.offsets[1:]) if found_tokens else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(texts.padded, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _encode_fragments(self, column: pa.Array) -> pa.Array:
        fragments = TextBuffer.of(column)
        symbols = self._byte_ids[fragments.data]
        for token, token_id in self._special.items():
            if (row := column.index(token).as_py()) >= 0:
                start, end = fragments.offsets[row : row + 2]
                symbols[start], symbols[start + 1 : end] = token_id, -1
        symbols, sizes = self._merges.apply(
            symbols[symbols >= 0], sums(symbols >= 0, fragments.offsets)
        )
        return lists(offsets_of(sizes), symbols.astype(np.int32))


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token.get(option)
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(options)
    )
