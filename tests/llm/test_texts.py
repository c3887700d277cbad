from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.arrays import slices_by_size, rolling_min
from touchline.llm.texts import TextBuffer, WordSequences

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(values, width):
    words = WordSequences.split(TextBuffer.of(pa.array(values, pa.string())))
    expected_words = [(value or "").encode().split() for value in values]
    assert words.joined().column().to_pylist() == [
        b" ".join(row) for row in expected_words
    ]
    windows = [
        tuple(row[start : start + width])
        for row in expected_words
        for start in range(len(row) - width + 1)
    ]
    hashes = words.window_hashes(width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = {
        "a" * 40,
        "a" * 41,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    }
    variants |= {"a" * i + "b" + "a" * (39 - i) for i in range(40)}
    assert len(
        set(WordSequences.split(TextBuffer.of(pa.array(variants))).hashes())
    ) == len(variants)


def test_supports_overlapping_slices_of_any_length():
    texts = TextBuffer.of(pa.array(["skipped", "abcdefghijklmnopqrstuvwxyz"])[1:])
    starts, ends = np.triu_indices(27)
    assert texts.slices(starts, ends).to_pylist() == [
        texts[0][start:end] for start, end in zip(starts, ends)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=30), st.integers(1, 18))
def test_rolling_min_and_slices_by_size(values, width):
    numbers = np.array(values, np.int64)
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(numbers, width).tolist() == expected
    chunks = [values[chunk_slice] for chunk_slice in slices_by_size(numbers, width)]
    assert sum(chunks, []) == values and all(
        sum(chunk) <= width or len(chunk) == 1 for chunk in chunks
    )
