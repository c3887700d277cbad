"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are three UTF-8 bytes with
ASCII letters lowercased, so one index serves both case-sensitive and ASCII case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from touchline.llm.texts import TextBuffer

# A subpattern that can match more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    if pattern.flags & re.UNICODE:
        raise ValueError(
            "compile the pattern with re.ASCII: the index knows no other case folding"
        )
    return _to_query(_analyse_sequence(syntax.parse(pattern.pattern, pattern.flags)))


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query.parts))
    )


class TrigramIndex:
    """An inverted index from each given trigram to the sorted indices of the rows in a block that contain it."""

    def __init__(self, texts: TextBuffer, trigrams: Iterable[bytes]):
        texts = texts.lowered()
        target_codes = np.array(
            [int.from_bytes(trigram, "little") for trigram in trigrams], np.int64
        )
        is_target_prefix = np.zeros(1 << 16, bool)
        is_target_prefix[target_codes & 0xFFFF] = True
        starts = np.flatnonzero(is_target_prefix[texts.grams(2)[: len(texts.data)]])
        codes = texts.read(starts, 3).astype(np.int64)
        is_target = np.isin(codes, target_codes)
        starts = starts[is_target]
        codes = codes[is_target]
        rows = texts.rows_at(starts)
        self._postings = np.unique(
            (codes << 32 | rows)[starts + 3 <= texts.offsets[rows + 1]]
        )
        self._rows = np.arange(len(texts))

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the rows that satisfy the query."""
        if isinstance(query, AllOf):
            return reduce(np.intersect1d, map(self.candidates, query.parts), self._rows)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, map(self.candidates, query.parts))
        code = int.from_bytes(query, "little")
        start, end = np.searchsorted(self._postings, [code << 32, (code + 1) << 32])
        return self._postings[start:end] & 0xFFFFFFFF


# Result of analysing a subpattern: the exact set of strings it can match, or a trigram query as a fallback.
_PatternInfo = set[bytes] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    return _analyse_concatenation(
        _analyse_node(opcode.name, argument) for opcode, argument in nodes
    )


def _analyse_concatenation(parts: Iterable[_PatternInfo]) -> _PatternInfo:
    exact_set, conditions = {b""}, []
    for part in parts:
        if isinstance(part, set) and len(exact_set) * len(part) <= MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
        else:
            conditions += [_to_query(exact_set), _to_query(part)]
            exact_set = part if isinstance(part, set) else {b""}
    return _all_of([*conditions, _to_query(exact_set)]) if conditions else exact_set


def _analyse_node(opcode: str, argument) -> _PatternInfo:
    if opcode == "LITERAL":
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode == "RANGE" and argument[1] - argument[0] < MAX_EXACT_STRINGS:
        return _analyse_alternation(
            [
                _analyse_node("LITERAL", code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode == "IN":
        return _analyse_alternation(
            [_analyse_node(member.name, value) for member, value in argument]
        )
    if opcode == "BRANCH":
        return _analyse_alternation(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode == "SUBPATTERN" and not argument[1] & re.UNICODE:
        return _analyse_sequence(argument[3])
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_count = argument[0]
        max_count = argument[1]
        body = _analyse_sequence(argument[2])
        if max_count <= 3:
            return _analyse_concatenation(
                [body] * min_count
                + [_analyse_alternation([body, {b""}])] * (max_count - min_count)
            )
        return _analyse_concatenation([body] * min(min_count, 3) + [MATCH_ALL])
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    return MATCH_ALL


def _analyse_alternation(parts: list[_PatternInfo]) -> _PatternInfo:
    if (
        all(isinstance(part, set) for part in parts)
        and len(exact_set := set().union(*parts)) <= MAX_EXACT_STRINGS
    ):
        return exact_set
    return _any_of(map(_to_query, parts))


def _to_query(known: _PatternInfo) -> Query:
    if not isinstance(known, set):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
