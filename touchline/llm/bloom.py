"""Bloom filter cascades, built and queried with DataFrame functions only.

Based on Larisch et al., "CRLite" (2017). The first level stores the members, the second stores the false positives
of the first, the third stores the members that match the second, and so on until a level has no false positives.
Membership tests are exact for every key that the cascade was built against.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import nested_literal
from touchline.session import materialise

# Each level has a false positive rate of at most about 1 in 2 ** MIN_HASHES.
MIN_HASHES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `hashes` hash functions and `size` bits, stored in 64-bit `words`."""

    seed: int
    hashes: int
    size: int
    words: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a half-full filter from the `num_keys` values in `key`. Only its words are collected to the driver."""
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        empty_filter = cls(seed, num_hashes, 64 * num_words)
        bits = keys.select(F.explode(empty_filter._bits(F.col("key"))).alias("bit"))
        words_by_index = dict(
            bits.groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        return replace(
            empty_filter,
            words=tuple(words_by_index.get(index, 0) for index in range(num_words)),
        )

    def may_hold(self, key: Column) -> Column:
        words = nested_literal(self.words, "array<long>")
        return F.forall(
            self._bits(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )

    def _bits(self, key: Column) -> Column:
        hash_indices = F.sequence(F.lit(1), F.lit(self.hashes))
        return F.transform(
            hash_indices,
            lambda i: F.pmod(F.xxhash64(F.lit(self.seed), i, key), F.lit(self.size)),
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        non_members: DataFrame,
        max_non_members: int,
        min_hashes: int = MIN_HASHES,
    ) -> BloomFilterCascade:
        """Build a cascade that distinguishes two disjoint sets of distinct `key` values.

        `max_non_members` is an upper bound on the size of `non_members`. The first level is sized to give
        about as many false positives as there are members. The cascade therefore uses about
        1.44 log2(non_members / members) + 10 bits per member, and only keys that pass a level are shuffled.
        """
        levels: list[BloomFilter] = []
        while num_members := members.count():
            num_hashes = max(
                min_hashes, math.ceil(math.log2(1 + max_non_members / num_members))
            )
            levels.append(
                BloomFilter.of(members, num_members, num_hashes, seed=len(levels))
            )
            false_positives = materialise(
                non_members.where(levels[-1].may_hold(F.col("key")))
            )
            members, non_members, max_non_members = (
                false_positives,
                members,
                num_members,
            )
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Check whether `key` is a member. The key must be in one of the two sets used to build the cascade."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member
