"""Load a SentencePiece BPE model and segment marked words into its pieces.

The model replaces every space with the word boundary marker U+2581 and prepends one to the text. This module
represents markers as plain spaces. A *marked word* is a run of markers followed by everything up to the next marker.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import lists, offsets_of, ranges, sums
from touchline.llm.merging import MergeRules
from touchline.llm.texts import TextBuffer

WORD_BOUNDARY_MARKER = "▁"

# Piece types and the protobuf field numbers read from a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECES, TRAINER, NORMALISER = 1, 2, 3
SPELLING, SCORE, KIND = 1, 2, 3
UNKNOWN_TEXT, BEGIN_PIECE, END_PIECE = 44, 46, 47
# Required model settings, as (message, field, default value, required value).
REQUIRED_SETTINGS = {
    "the BPE model type": (TRAINER, 3, 1, 2),
    "markers before words": (TRAINER, 24, 0, 0),
    "byte fallback": (TRAINER, 35, 0, 1),
    "no normalisation": (NORMALISER, 2, b"", b""),
    "a marker before the text": (NORMALISER, 3, 1, 1),
    "all white space kept": (NORMALISER, 4, 1, 0),
    "spaces as markers": (NORMALISER, 5, 1, 1),
}


class Piece(NamedTuple):
    spelling: str
    score: float
    kind: int


class PieceModel:
    """A SentencePiece model with byte fallback whose pieces never cross a marked word boundary.

    `spellings` maps each token id to its bytes: markers are spaces, a byte piece is its byte and a control piece
    is empty.
    """

    def __init__(
        self,
        pieces: list[Piece],
        begin: str = "<s>",
        end: str = "</s>",
        unknown_text: str = " ⁇ ",
    ):
        if any(
            kind == NORMAL and WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
            for text, _, kind in pieces
        ):
            raise ValueError(
                "some pieces cross a whitespace marker, so words cannot be segmented on their own"
            )
        if not {piece.kind for piece in pieces} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        reserved_ids = {
            piece.spelling: token_id
            for token_id, piece in enumerate(pieces)
            if piece.kind != NORMAL
        }
        self.begin_id = reserved_ids[begin]
        self.end_id = reserved_ids[end]
        self._byte_ids = np.array(
            [reserved_ids[f"<0x{value:02X}>"] for value in range(256)]
        )
        # Append an empty control piece as a placeholder for out-of-vocabulary ids.
        self._kinds = np.array([*(piece.kind for piece in pieces), CONTROL], np.uint8)
        self.spellings = pa.array(
            [*(_piece_to_bytes(piece, unknown_text) for piece in pieces), b""],
            pa.large_binary(),
        )

        vocab = {
            text.replace(WORD_BOUNDARY_MARKER, " "): token_id
            for token_id, (text, _, kind) in enumerate(pieces)
            if kind == NORMAL
        }
        characters = sorted(
            (ord(text), token_id) for text, token_id in vocab.items() if len(text) == 1
        )
        self._characters, self._character_ids = (
            np.array(characters, np.int32).reshape(-1, 2).T.copy()
        )
        self._merges = MergeRules(
            list(self._merge_rules(vocab, [piece.score for piece in pieces]))
        )

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a sentencepiece `.model` file. Raise `ValueError` if it does not match `REQUIRED_SETTINGS`."""
        fields = list(_fields(Path(path).read_bytes()))
        messages = {
            number: dict(_fields(dict(fields).get(number, b"")))
            for number in (TRAINER, NORMALISER)
        }
        for setting, (message, field, default, required) in REQUIRED_SETTINGS.items():
            if messages[message].get(field, default) != required:
                raise ValueError(f"{path} is not a SentencePiece model with {setting}")
        entries = (dict(_fields(value)) for number, value in fields if number == PIECES)
        pieces = [
            Piece(
                entry[SPELLING].decode(),
                *struct.unpack("<f", entry.get(SCORE, bytes(4))),
                entry.get(KIND, NORMAL),
            )
            for entry in entries
        ]
        arg_names = {
            BEGIN_PIECE: "begin",
            END_PIECE: "end",
            UNKNOWN_TEXT: "unknown_text",
        }
        kwargs = {
            arg_names[field]: text.decode()
            for field, text in messages[TRAINER].items()
            if field in arg_names
        }
        return cls(pieces, **kwargs)

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each marked word. Out-of-vocabulary characters fall back to their UTF-8 bytes."""
        texts = TextBuffer.of(words)
        vocab_size = len(self._kinds)
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        symbol_map = vocab_size + np.arange(
            max(code_points.max(initial=0), self._characters.max(initial=0)) + 1
        )
        symbol_map[self._characters] = self._character_ids
        symbols, sizes = self._merges.apply(
            symbol_map[code_points], sums(texts.data & 0xC0 != 0x80, texts.offsets)
        )

        oov_indices = np.flatnonzero(symbols >= vocab_size)
        code_points = (symbols[oov_indices] - vocab_size).astype("<i4")
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        starts = offsets_of(widths)
        oov_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ranges(starts[oov_indices], widths[oov_indices])] = self._byte_ids[
            oov_bytes
        ]
        return lists(starts[offsets_of(sizes)], ids)

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Return the token ids of each text in a block, without BOS and EOS tokens."""
        words, word_counts = split_marked_words(texts)
        return concat_word_token_ids(
            self.segment(words.dictionary), words.indices, word_counts
        )

    def decode(self, ids: pa.Array, token_counts: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text, stripping the leading marker from its first piece."""
        ids = ids.fill_null(-1).to_numpy()
        offsets = offsets_of(token_counts)
        placeholder_id = len(self._kinds) - 1
        ids = np.where((ids >= 0) & (ids < placeholder_id), ids, placeholder_id)
        kinds = self._kinds[ids]
        token_bytes = TextBuffer.of(self.spellings.take(ids))

        # A character's bytes never span a control piece, so split at control pieces and decode each part separately.
        control_indices = np.flatnonzero(kinds == CONTROL)
        splits = np.unique(
            np.concatenate([offsets, control_indices, control_indices + 1])
        )
        parts = TextBuffer(token_bytes.padded, token_bytes.offsets[splits])
        first_kinds = kinds[splits[:-1]].tolist()

        def decode_sequence(start: int, end: int) -> str:
            text_indices = [
                index for index in range(start, end) if first_kinds[index] != CONTROL
            ]
            text = "".join(
                _decode_with_replacement(parts[index]) for index in text_indices
            )
            return (
                text.removeprefix(" ")
                if text_indices and first_kinds[text_indices[0]] == NORMAL
                else text
            )

        bounds = np.searchsorted(splits, offsets).tolist()
        return pa.array(map(decode_sequence, bounds, bounds[1:]), pa.string())

    def _merge_rules(
        self, vocab: dict[str, int], scores: list[float]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a merge rule for each pair of symbols that concatenate to a piece, ranked by descending score."""
        score_to_rank = {
            score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
        }
        symbols = {
            character: len(self._kinds) + ord(character)
            for text in vocab
            for character in text
        } | vocab
        for text, token_id in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in symbols and text[split:] in symbols:
                    yield symbols[text[:split]], symbols[
                        text[split:]
                    ], token_id, score_to_rank[scores[token_id]]


def add_prefix_space(texts: TextBuffer) -> TextBuffer:
    """Prepend a space to each non-empty text."""
    parts = (part for row in np.flatnonzero(texts.sizes) for part in (b" ", texts[row]))
    return TextBuffer.from_parts(parts, offsets_of(texts.sizes + (texts.sizes > 0)))


def split_marked_words(texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into marked words. Return the dictionary-encoded words and the word count of each text."""
    if WORD_BOUNDARY_MARKER.encode() in texts.padded:
        texts = TextBuffer.of(
            pc.replace_substring(texts.column(), WORD_BOUNDARY_MARKER, " ")
        )
    marked = add_prefix_space(texts)
    is_marker = marked.data == ord(" ")
    is_boundary = np.zeros(len(marked.data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] > is_marker[:-1]
    is_boundary[marked.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return TextBuffer(marked.padded, bounds).column().dictionary_encode(), np.diff(
        np.searchsorted(bounds, marked.offsets)
    )


def concat_word_token_ids(
    word_token_ids: pa.Array, indices: pa.Array | np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    """Look up each word's token ids by index and concatenate them into one list per text of `word_counts` words."""
    ordered_ids = word_token_ids.take(indices)
    return lists(
        ordered_ids.offsets.to_numpy()[offsets_of(word_counts)], ordered_ids.values
    )


def _piece_to_bytes(piece: Piece, unknown_text: str) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.spelling[3:5])
    return {
        NORMAL: piece.spelling.replace(WORD_BOUNDARY_MARKER, " "),
        UNKNOWN: unknown_text,
        CONTROL: "",
    }[piece.kind].encode()


def _decode_with_replacement(data: bytes) -> str:
    """Decode UTF-8, replacing each individual invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
        else:
            raise ValueError("the file is not a SentencePiece model")
