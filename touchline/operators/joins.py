"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import quoted
from touchline.session import materialise

BROADCAST_ROWS = 500_000

# Cap the Bloom filter at this many 64-bit words, so it can be broadcast regardless of the number of keys.
SIEVE_WORDS = 2**19


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but a table just grouped by `on` would reuse its partitioning. Null-safe join keys force a separate
    shuffle, so they are used even when nulls must not match. Spark still broadcasts the lookup table
    if it is small enough.
    """
    if not nulls_match:
        lookup_df = lookup_df.where(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in on)
        )
    aliases = _join_key_aliases(on)
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), _null_safe_join_condition(aliases), how
    ).drop(*aliases.values())


def sparse_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a null-safe left `lookup_join` against a narrow, materialised table that has no match for most rows.

    If the table is too large to broadcast, a Bloom filter lets unmatched rows skip the shuffle, at the cost of
    scanning `rows` twice.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return lookup_join(rows, F.broadcast(lookup_df), on, nulls_match=True)
    candidates, unmatched = split_by_bloom_filter(rows, lookup_df, on)
    return lookup_join(
        candidates, never_broadcast(lookup_df), on, nulls_match=True
    ).unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without shuffling the rows.

    Each key sets one bit chosen by its hash, so the key columns must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    word_idx = f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = F.broadcast(
        keys.groupBy(F.expr(f"{word_idx} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    is_bit_set = F.expr(f"{word_idx} = _word AND (_bits & {bit_mask}) != 0")
    return rows.join(bloom_filter, is_bit_set, "semi"), rows.join(
        bloom_filter, is_bit_set, "anti"
    )


def natural_outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Run a null-safe full outer join on all columns common to both sides."""
    aliases = _join_key_aliases(
        [name for name in left.columns if name in right.columns]
    )
    joined = left.join(
        right.withColumnsRenamed(aliases), _null_safe_join_condition(aliases), "full"
    )
    coalesced_keys = [
        f"coalesce({quoted(name)}, {alias}) AS {quoted(name)}"
        for name, alias in aliases.items()
    ]
    non_key_cols = [
        quoted(name) for name in left.columns + right.columns if name not in aliases
    ]
    return joined.selectExpr(*coalesced_keys, *non_key_cols)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input whose size Spark would underestimate, such as vectors or search results."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise and count a narrow join input, and broadcast it if it is small.

    Otherwise hint a sort-merge join. Either way, the other side of the join is never broadcast.
    """
    materialised = materialise(df)
    return (
        F.broadcast(materialised)
        if materialised.count() <= BROADCAST_ROWS
        else never_broadcast(materialised)
    )


def _join_key_aliases(on: Sequence[str]) -> dict[str, str]:
    return {name: f"_key_{idx}" for idx, name in enumerate(on)}


def _null_safe_join_condition(aliases: dict[str, str]) -> Column:
    return F.expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
