"""Fuzzy name lookup using an inverted index on character counts, guaranteed to find the best match.

A text is a set of *tokens*, one per character occurrence: its first `a`, its second `a` and so on. The token overlap of
two texts is an upper bound on the characters in their matching blocks. With tokens sorted rarest first, the overlap is
in turn bounded by the tokens remaining in either text from their first shared one (the prefix and positional filters of
Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Posting lists are therefore keyed by token,
name length and remaining token count, and a query with a minimum score reads only a few lists for its rarest tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.name_search import best_matches
from touchline.operators.ranking import top_k_per_group
from touchline.session import materialise

# Only this many tokens are ranked by frequency. The rest are treated as rarer, in an arbitrary but fixed order.
RANKED_TOKENS = 10_000
# Wildcard token that indexes every name, for queries where scanning all names of certain lengths is cheaper.
ANY_NAME = -1
# A query with a lower score floor first probes only the posting lists that could reach this score.
INITIAL_THRESHOLD = 0.8
POSTING_LIST_KEY = ["token", "length", "left"]


class NameIndex:
    """An inverted index from tokens to the targets (`match`, `rank`) of each group."""

    def __init__(self, targets: DataFrame, on: Sequence[str]):
        self._on, targets = list(on), materialise(targets)
        token_counts = (
            targets.select(F.explode(_tokens_by_rarity("match", {})).alias("token"))
            .groupBy("token")
            .count()
        )
        self._commonness = dict(
            token_counts.orderBy(F.desc("count"), "token")
            .limit(RANKED_TOKENS)
            .collect()
        )
        self._postings = self._by_token(targets, "match")

    def visits(self, sources: DataFrame) -> DataFrame:
        """Return one row per source (`text`, `floor`) and posting list to probe, with the list's size as `names`.

        With a low floor, a source's posting lists overlap so much that it probes the `ANY_NAME` lists instead.
        """
        on, source_key = self._on, [*self._on, "text"]
        list_sizes = self._postings.groupBy(*on, *POSTING_LIST_KEY).agg(
            F.count("*").alias("names")
        )
        source_tokens = self._by_token(sources, "text").withColumnsRenamed(
            {"length": "own_length", "left": "own_left"}
        )
        prefix_tokens = source_tokens.where(
            "2 * own_left >= floor * (own_length + own_left) - 1e-9"
        )
        candidates = lookup_join(prefix_tokens, list_sizes, [*on, "token"], "inner")
        candidates = materialise(
            candidates.where(
                "2 * least(own_left, left) >= floor * (own_length + length) - 1e-9"
            )
        )
        reads_all = F.expr(
            f"min(floor) <= 0 OR sum(if(token = {ANY_NAME}, -names, names)) >= 0 AS reads_all"
        )
        probes = lookup_join(
            candidates, candidates.groupBy(source_key).agg(reads_all), source_key
        )
        return probes.where(f"(reads_all OR text = '') = (token = {ANY_NAME})").select(
            *source_key, "floor", *POSTING_LIST_KEY, "names"
        )

    def best_matches(self, sources: DataFrame) -> DataFrame:
        """Return each source's best `match` and `score`, given a `floor` that some target in its group is known to reach.

        Ties are broken by lowest rank. Sources with no target are omitted.
        """
        return self._best_in_reach(self.with_raised_floors(sources))

    def with_raised_floors(self, sources: DataFrame) -> DataFrame:
        """Raise each low floor to the best score among the few candidates that could reach `INITIAL_THRESHOLD`.

        A floor is often low only because the initial match was poor, such as for a typo listed under the wrong club.
        """
        source_key = [*self._on, "text"]
        sources = materialise(sources)
        first_pass_sources = sources.where(
            F.col("floor") < INITIAL_THRESHOLD
        ).withColumn("floor", F.lit(INITIAL_THRESHOLD))
        if first_pass_sources.isEmpty():
            return sources
        scored = lookup_join(
            sources, self._best_in_reach(first_pass_sources), source_key
        )
        return scored.select(*source_key, F.greatest("floor", "score").alias("floor"))

    def _best_in_reach(self, sources: DataFrame) -> DataFrame:
        join_key = [*self._on, *POSTING_LIST_KEY]
        probes = materialise(self.visits(sources).drop("names"))
        postings = materialise(
            self._postings.join(
                broadcast_if_small(probes.select(join_key).distinct()), join_key, "semi"
            )
        )
        matches = best_matches(probes, postings, join_key).where("match IS NOT NULL")
        best = top_k_per_group(
            matches, [*self._on, "text"], [F.desc("score"), "rank"], 1
        )
        return best.select(*self._on, "text", "match", "score")

    def _by_token(self, names: DataFrame, column: str) -> DataFrame:
        tokenised = materialise(
            names.withColumn("tokens", _tokens_by_rarity(column, self._commonness))
        )
        exploded = tokenised.selectExpr(
            "*",
            "size(tokens) AS length",
            f"posexplode(array_prepend(tokens, {ANY_NAME}))",
        )
        return exploded.selectExpr(
            *names.columns,
            "col AS token",
            "length",
            "least(length + 1 - pos, length) AS left",
        )


def _tokens_by_rarity(column: str, token_counts: dict[int, int]) -> Column:
    """Tokenise a text column, rarest first. Each token packs the occurrence index above a 21-bit code point."""

    def tokenise(text: str) -> list[int]:
        tokens = (
            occurrence << 21 | ord(char)
            for char, count in Counter(text).items()
            for occurrence in range(count)
        )
        return sorted(tokens, key=lambda token: (token_counts.get(token, 0), token))

    @F.arrow_udf("array<long>")
    def tokenise_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(tokenise, texts.to_pylist()), pa.list_(pa.int64()))

    return tokenise_udf(column)
