"""Fuzzy string matching within groups.

Sources hold the query string in `text`, and targets hold the candidate string in `match`.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.spelling import (
    BLOCK_RATIO,
    REVERSED_BLOCK_RATIO,
    SimilarityMeasure,
    BitParallelNameIndex,
)
from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    to_values,
)
from touchline.operators.frames import union_by_name
from touchline.operators.ranking import with_row_number, top_k_per_group
from touchline.operators.tiles import TileGrid
from touchline.session import materialise_as_table

SOURCE_BLOCK_ROWS = 512
TARGET_BLOCK_ROWS = 4096

# With at most this many targets, scoring them all is cheaper than computing upper bounds.
FEW_TARGETS = 6

# Most searches terminate within this many of the highest upper bounds.
INITIAL_SORT_SIZE = 16

PAIR_SCHEMA = "text string, match string, score double"


def best_matches(
    sources: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    measure: SimilarityMeasure = BLOCK_RATIO,
    top: int = 1,
) -> DataFrame:
    """Return each source with its `top` most similar targets in the same group, however low their scores.

    Adds the target's columns, `score`, `place` and the group's target count as `choices`. Ties are broken
    by lowest target `rank`, and a source with no targets appears once, with nulls. The result is exact:
    targets are scored in descending order of upper bound until no remaining bound can beat the current
    results. If sources have a `floor` column, targets whose upper bound is below it are skipped.
    """
    source_columns = sources.columns
    target_columns = [name for name in targets.columns if name not in on]

    def search(
        batch: pa.RecordBatch, tiles: list[tuple[range, range]]
    ) -> Iterator[Columns]:
        texts, matches, ranks = map(
            to_values, (batch["text"], batch["match"], pc.rank(batch["rank"]))
        )
        min_scores = (
            to_values(batch["floor"])
            if "floor" in source_columns
            else np.zeros(batch.num_rows)
        )
        results = []
        for left, right in tiles:
            by_rank = sorted(right, key=ranks.__getitem__)
            names = [matches[row] for row in by_rank]
            name_index = (
                BitParallelNameIndex(names) if len(names) > FEW_TARGETS else None
            )
            for row in left:
                upper_bounds = (
                    name_index.ceilings(texts[row], measure)
                    if name_index
                    else np.ones(len(names))
                )
                upper_bounds[upper_bounds < min_scores[row]] = -1
                top_matches = _find_top_matches(
                    texts[row], names, upper_bounds, measure, top
                )
                hits = [(by_rank[index], score) for score, index in top_matches] or [
                    (None, None)
                ]
                results += [
                    (row, *hit, position, len(names))
                    for position, hit in enumerate(hits, 1)
                ]
        if results:
            source_rows, target_rows, scores, positions, target_counts = zip(*results)
            yield (
                select_columns(batch, source_columns, np.array(source_rows))
                | select_columns(
                    batch, target_columns, pa.array(target_rows, pa.int64())
                )
                | {"score": scores, "place": positions, "choices": target_counts}
            )

    schema = build_output_schema(
        sources, source_columns, "score double, place int, choices long"
    )
    for name in target_columns:
        schema.add(name, targets.schema[name].dataType)
    grid = TileGrid(sources, targets, on, SOURCE_BLOCK_ROWS, TARGET_BLOCK_ROWS)
    matches = grid.map_in_bulk(search, schema)
    if not grid.splits_right:
        return matches
    target_count = F.sum(F.expr("if(place = 1, choices, 0)")).over(
        Window.partitionBy(source_columns)
    )
    matches = matches.withColumn("choices", target_count)
    merged = top_k_per_group(
        matches, source_columns, [F.desc_nulls_last("score"), "rank"], top
    )
    return merged.where("place = 1 OR score IS NOT NULL")


def _find_top_matches(
    text: str,
    names: Sequence[str],
    upper_bounds: np.ndarray,
    measure: SimilarityMeasure,
    top: int,
) -> list[tuple[float, int]]:
    """Return the top (score, index) pairs, breaking ties by lower index. Names with a negative bound are skipped."""
    best: list[tuple[float, int]] = []
    for index in _iter_indexes_descending(upper_bounds):
        if upper_bounds[index] < 0 or (
            len(best) == top and (-upper_bounds[index], index) > best[-1]
        ):
            break
        insort(best, (-measure.score(text, names[index]), int(index)))
        del best[top:]
    return [(-neg_score, index) for neg_score, index in best]


def _iter_indexes_descending(values: np.ndarray) -> Iterator[int]:
    """Yield indexes by descending value, breaking ties by lower index. The low values are sorted lazily."""
    if len(values) <= 2 * INITIAL_SORT_SIZE:
        yield from np.argsort(-values, kind="stable")
        return
    is_high = values >= np.partition(values, -INITIAL_SORT_SIZE)[-INITIAL_SORT_SIZE]
    for indexes in (np.flatnonzero(is_high), np.flatnonzero(~is_high)):
        yield from indexes[np.argsort(-values[indexes], kind="stable")]


def match_one_to_one(
    sources: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Greedily match sources to targets by descending similarity until one side of a group is exhausted.

    Returns `on`, `text`, `match` and `score`. Ties are broken by `text`, then by `match`.

    While any group is too large for one tile, distributed passes resolve pairs that greedy matching is guaranteed to
    select: mutual best matches, and the matches of the top-scoring texts, which resolves tied scores a whole block
    at a time. Once all remaining scores are zero, the remaining names are paired in sort order.
    """
    matched_dfs = []
    while (
        grid := TileGrid(sources, targets, on, SOURCE_BLOCK_ROWS, TARGET_BLOCK_ROWS)
    ).is_split:
        ranked = targets.selectExpr("*", "match AS rank")
        top_matches = materialise_as_table(
            best_matches(sources, ranked, on).where("score > 0")
        )
        if top_matches.isEmpty():
            return union_by_name([_pair_by_rank(sources, targets, on), *matched_dfs])
        confirmed = _find_mutual_best_matches(top_matches, sources, targets, on).union(
            _match_top_block(top_matches, ranked, on)
        )
        matched_dfs.append(materialise_as_table(confirmed.distinct()))
        sources = materialise_as_table(
            sources.join(matched_dfs[-1], [*on, "text"], "anti")
        )
        targets = materialise_as_table(
            targets.join(matched_dfs[-1], [*on, "match"], "anti")
        )

    def match_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> Iterator[Columns]:
        texts, matches, scores = zip(
            *_match_greedily(left["text"].to_pylist(), right["match"].to_pylist())
        )
        yield select_columns(left.slice(0, len(texts)), on) | {
            "text": texts,
            "match": matches,
            "score": scores,
        }

    return union_by_name(
        [
            grid.map(match_tile, build_output_schema(sources, on, PAIR_SCHEMA)),
            *matched_dfs,
        ]
    )


def _pair_by_rank(
    sources: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    paired = with_row_number(sources, on, ["text"], "turn").join(
        with_row_number(targets, on, ["match"], "turn"), [*on, "turn"]
    )
    return paired.selectExpr(*on, "text", "match", "0D AS score")


def _match_top_block(
    top_matches: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Greedily match the block of top-scoring texts, stopping when the first text outside the block would be next.

    Each text gets as many candidates as there are texts in the block, so none can run out.
    """
    block_size = SOURCE_BLOCK_ROWS
    top_texts = top_k_per_group(
        top_matches.select(*on, "text", "score"),
        on,
        [F.desc("score"), "text"],
        block_size + 1,
    )
    top_texts = materialise_as_table(top_texts)
    candidates = best_matches(
        top_texts.where(F.col("place") <= block_size).select(*on, "text"),
        targets,
        on,
        top=block_size,
    )
    candidates = candidates.unionByName(
        top_texts.where(F.col("place") > block_size), allowMissingColumns=True
    )

    def select_greedy_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("score", "descending"), ("text", "ascending"), ("match", "ascending")]
        )
        used_texts = set()
        used_matches = set()
        selected_rows = []
        for row, (text, match) in enumerate(
            zip(table["text"].to_pylist(), table["match"].to_pylist())
        ):
            if match is None:
                break
            if text not in used_texts and match not in used_matches:
                used_texts.add(text)
                used_matches.add(match)
                selected_rows.append(row)
        return table.take(selected_rows)

    grouped = candidates.select(*on, "text", "match", "score").groupBy(*on)
    return grouped.applyInArrow(
        select_greedy_pairs, build_output_schema(top_matches, on, PAIR_SCHEMA)
    )


def _find_mutual_best_matches(
    top_matches: DataFrame, sources: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    reverse_matches = best_matches(
        targets.withColumnRenamed("match", "text"),
        sources.selectExpr(*on, "text AS match", "text AS rank"),
        on,
        REVERSED_BLOCK_RATIO,
    )
    swapped = reverse_matches.selectExpr(*on, "match AS text", "text AS match")
    return top_matches.join(swapped, [*on, "text", "match"], "semi").select(
        *on, "text", "match", "score"
    )


def _match_greedily(
    texts: list[str], names: list[str]
) -> Iterator[tuple[str, str, float]]:
    """Yield greedy matches from a heap of each text's best available name, requeuing a text if its name is taken."""
    names = sorted(names)
    name_index = BitParallelNameIndex(names)
    is_available = np.ones(len(names), bool)

    def find_best_available(text: str) -> tuple[float, str, int]:
        upper_bounds = np.where(
            is_available, name_index.ceilings(text, BLOCK_RATIO), -1.0
        )
        [(score, index)] = _find_top_matches(text, names, upper_bounds, BLOCK_RATIO, 1)
        return -score, text, index

    heap = sorted(map(find_best_available, texts))
    while heap and is_available.any():
        neg_score, text, index = heapq.heappop(heap)
        if is_available[index]:
            is_available[index] = False
            yield text, names[index], -neg_score
        else:
            heapq.heappush(heap, find_best_available(text))
