"""String similarity measures, with a cheap upper bound that prunes most comparisons."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def block_ratio(a: str, b: str) -> float:
    """Compute the Ratcliff-Obershelp similarity: the fraction of both strings covered by matching blocks.

    The longest common substring (earliest in `a`, then in `b`) forms a block, and the search repeats
    on either side of it. The result therefore depends on argument order.
    """
    if a == b:
        return 1.0
    matched = 0
    stack = [(a, b)]
    while stack:
        a_part, b_part = stack.pop()
        start = size = position = 0
        while position + size < len(a_part):
            if a_part[position : position + size + 1] in b_part:
                start, size = position, size + 1
            else:
                position += 1
        if size:
            matched += size
            before, _, after = b_part.partition(a_part[start : start + size])
            if start and before:
                stack.append((a_part[:start], before))
            if after:
                stack.append((a_part[start + size :], after))
    return 2 * matched / (len(a) + len(b))


def block_ratio_column(a: Column | str, b: Column | str) -> Column:
    """Compute `block_ratio` for two non-null columns.

    The UDF is expensive, so it is marked non-deterministic only to stop the optimiser from moving or duplicating it.
    """

    @F.arrow_udf("double")
    def block_ratio_udf(a_values: pa.Array, b_values: pa.Array) -> pa.Array:
        return pa.array(
            map(block_ratio, a_values.to_pylist(), b_values.to_pylist()), pa.float64()
        )

    return block_ratio_udf.asNondeterministic()(a, b)


class SimilarityMeasure(NamedTuple):
    """A similarity function and its upper bound, given the longest common subsequence and string lengths."""

    score: Callable[[str, str], float]
    ceiling: Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def _block_ratio_upper_bound(
    common: np.ndarray, length: int, lengths: np.ndarray
) -> np.ndarray:
    total = length + lengths
    return np.where(total > 0, 2 * common / np.maximum(total, 1), 1.0)


BLOCK_RATIO = SimilarityMeasure(block_ratio, _block_ratio_upper_bound)
REVERSED_BLOCK_RATIO = SimilarityMeasure(
    lambda a, b: block_ratio(b, a), _block_ratio_upper_bound
)


class BitParallelNameIndex:
    """An index that packs names into one bit vector, so a string can be compared with all of them at once."""

    def __init__(self, names: Sequence[str]):
        self._lengths = np.array([len(name) for name in names])
        ends = np.cumsum(self._lengths + 1)
        self._starts = ends - self._lengths - 1
        self._code_points = np.frombuffer(
            (" ".join(names) + " ").encode("utf-32-le"), np.int32
        ).copy()
        self._code_points[ends - 1] = -1
        self._letters = self._bits(self._code_points >= 0)
        self._places: dict[str, int] = {}

    def ceilings(self, text: str, measure: SimilarityMeasure) -> np.ndarray:
        """Return an upper bound on each name's similarity to `text`.

        The bound uses the bit-parallel longest common subsequence algorithm (Hyyrö, 2004). A padding bit
        after each name stops carries from propagating into the next.
        """
        unmatched = self._letters
        for character in text:
            if character not in self._places:
                self._places[character] = self._bits(
                    self._code_points == ord(character)
                )
            match_mask = unmatched & self._places[character]
            unmatched = (
                (unmatched + match_mask) | (unmatched ^ match_mask)
            ) & self._letters
        packed = (unmatched ^ self._letters).to_bytes(
            len(self._code_points) // 8 + 1, "little"
        )
        matched = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        lcs_lengths = np.add.reduceat(matched, self._starts, dtype=np.int32)
        return measure.ceiling(lcs_lengths, len(text), self._lengths)

    @staticmethod
    def _bits(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
