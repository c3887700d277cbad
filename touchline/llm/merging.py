"""The merge step shared by all BPE tokenizers: merge the lowest-rank adjacent pair, taking the leftmost on a tie."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from touchline.llm.arrays import offsets_of, sums

# Longer sequences keep their pairs in a heap to avoid a rescan after every merge.
MAX_SCAN_SYMBOLS = 96
# Exclusive upper bound on symbol ids, large enough for a vocabulary plus all code points.
SYMBOL_LIMIT = 1 << 23
DELETED = -1
NO_RANK = 1 << 30


class MergeRules:
    """BPE rules of (left symbol, right symbol, merged symbol, rank). Lower ranks apply first, and ranks may tie."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left, right, self._merged, ranks = (
            np.array(rules, np.int64).reshape(-1, 4).T.copy()
        )
        self._pairs = pd.Index(left * SYMBOL_LIMIT + right)
        self._ranks = np.append(ranks, NO_RANK)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each of the concatenated sequences until no rule applies. Return the new symbols and sizes."""
        symbols = np.append(symbols, DELETED).astype(np.int64)
        offsets = offsets_of(sizes)
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        self._merge_side_by_side(
            symbols, bounds[(sizes > 1) & (sizes <= MAX_SCAN_SYMBOLS)]
        )
        for start, end in bounds[sizes > MAX_SCAN_SYMBOLS].tolist():
            symbols[start:end] = self._merged_by_heap(symbols[start:end])
        return symbols[symbols != DELETED], sums(symbols != DELETED, offsets)

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * SYMBOL_LIMIT + right)

    def _merge_side_by_side(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Apply one merge per pass to every unfinished sequence. Sequence ends link to the trailing sentinel."""
        positions = np.arange(len(symbols))
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, positions[-1])
        prev_pos[bounds[:, 0]] = next_pos[bounds[:, 1] - 1] = positions[-1]
        rules = self._rules_for(symbols, symbols[next_pos])
        priorities = self._ranks[rules] << 32 | positions

        # Reverse the sequence order so that `reduceat` does not scan finished sequences between the active ones.
        bounds = bounds[::-1]
        while len(bounds):
            best = np.minimum.reduceat(priorities, bounds.ravel())[::2]
            can_merge = best < NO_RANK << 32
            bounds = bounds[can_merge]
            left = best[can_merge] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[rules[left]],
                DELETED,
                NO_RANK << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            rules[changed] = new_rules = self._rules_for(
                symbols[changed], symbols[next_pos[changed]]
            )
            priorities[changed] = self._ranks[new_rules] << 32 | changed

    def _merged_by_heap(self, sequence: np.ndarray) -> list[int]:
        rules_by_pair = self._rule_of
        symbols = [*sequence.tolist(), DELETED]
        prev_pos = list(range(-1, len(sequence)))
        next_pos = list(range(1, len(symbols) + 1))
        ranks = self._ranks[self._rules_for(sequence[:-1], sequence[1:])]
        positions = np.flatnonzero(ranks < NO_RANK)
        heap = np.sort(ranks[positions] << 32 | positions).tolist()
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_pos[left]
            current_rank, merged = rules_by_pair.get(
                symbols[left] * SYMBOL_LIMIT + symbols[right], (NO_RANK, DELETED)
            )
            if current_rank != rank:
                continue
            symbols[left], symbols[right] = merged, DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for first, second in (prev_pos[left], left), (left, next_pos[left]):
                if rule := rules_by_pair.get(
                    symbols[first] * SYMBOL_LIMIT + symbols[second]
                ):
                    heapq.heappush(heap, rule[0] << 32 | first)
        return symbols[:-1]

    @cached_property
    def _rule_of(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )
