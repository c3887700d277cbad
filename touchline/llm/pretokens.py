r"""Byte-level pre-tokenization: find where text is split before BPE merges are applied.

Split points match the standard regex below, but are computed for a whole block at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.arrays import ranges
from touchline.llm.texts import TextBuffer, build_byte_classes

SPACE, LETTER, NUMBER, SYMBOL = range(4)
ASCII_CLASSES = build_byte_classes(rb"[A-Za-z]", rb"[0-9]", rb"\S")
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Finds pre-token split points, caching the class of each non-ASCII character it encounters."""

    def __init__(self) -> None:
        self._known: dict[int, int] = {}

    def cuts(self, texts: TextBuffer, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of split points, with one entry before each byte and one after the last.

        `hard_boundaries` must be sorted. Neither pre-tokens nor lookahead cross them.
        """
        data, classes = texts.data, self._classes(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[hard_boundaries] = True
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is a space, attach it to the next pre-token.
        ends_whitespace = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1]
        )
        is_prefix_space = ends_whitespace & (data[:-1] == ord(" "))
        is_split[1:-1] &= ~is_prefix_space
        is_split[:-2] |= is_prefix_space
        last_char_offsets = np.flatnonzero(ends_whitespace & ~is_prefix_space)
        for _ in range(3):
            last_char_offsets -= data[last_char_offsets] & 0xC0 == 0x80
        is_split[last_char_offsets] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        remaining_bytes = (
            hard_boundaries[np.searchsorted(hard_boundaries, apostrophes, "right")]
            - apostrophes
            - 1
        )
        for suffix in CONTRACTIONS:
            next_bytes = texts.read(
                apostrophes + 1, np.minimum(remaining_bytes, len(suffix))
            )
            matches = apostrophes[next_bytes == int.from_bytes(suffix, "little")]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return is_split

    def _classes(self, texts: TextBuffer) -> np.ndarray:
        """Return the character class for each byte."""
        data = texts.data
        byte_classes = texts.translated(ASCII_CLASSES).copy()
        lead_offsets = np.flatnonzero(data >= 0xC0)
        remaining_bytes = texts.offsets[texts.rows_at(lead_offsets) + 1] - lead_offsets
        sizes = np.minimum(
            2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0),
            remaining_bytes,
        )
        characters, inverse = np.unique(
            texts.read(lead_offsets, sizes), return_inverse=True
        )
        char_classes = np.array(
            [self._class_of(character) for character in characters.tolist()], np.uint8
        )
        byte_classes[ranges(lead_offsets, sizes)] = np.repeat(
            char_classes[inverse], sizes
        )
        return byte_classes

    def _class_of(self, utf8: int) -> int:
        """Classify a character using the tokenizers library, since its Unicode version differs from Python's."""
        if utf8 not in self._known:
            character = utf8.to_bytes(4, "little").decode(errors="replace")[0]
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + character)) == 1
            )
            self._known[utf8] = next(matches, SPACE)
        return self._known[utf8]
