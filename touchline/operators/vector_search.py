"""Cosine similarity search over grouped unit vectors, without materialising a similarity matrix.

Candidates have an `id` and a `vector`; queries have a `query_id` and a `vector`. A query never matches
the candidate with its own id. Similarities are computed only as matrix products within tiles, and each
tile emits at most a short result list or a count per query.

When both sides of a group are large, each task holds a subset of the queries and streams the candidates, using
provable bounds to prune most pairs. A group with many millions of rows is first partitioned into cells, and each
query probes only the cells that may contain a match. Results remain exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.scores import RANKING_SCALE, ranking_key
from touchline.operators.batches import (
    Columns,
    select_columns,
    build_output_schema,
    split_by_key,
    to_matrix,
    to_values,
)
from touchline.operators.cells import (
    SKETCH_MARGIN,
    CellIndex,
    with_prefilter,
    iter_candidate_blocks,
)
from touchline.operators.joins import broadcast_if_small
from touchline.operators.ranking import top_k_per_group
from touchline.operators.summaries import GroupSummaries
from touchline.operators.sweeps import StatelessProcessor, Sweep, Unpack, as_they_are
from touchline.operators.tiles import Kernel, TileGrid
from touchline.session import materialise

Chunk = tuple[pa.RecordBatch, np.ndarray]

# Matrix multiplication is fastest on many rows at once, while passes over its result should fit in the CPU cache.
PRODUCT_ROWS = 512
CACHED_VALUES = 32_768

# Subtracted from the sort key of an excluded pair, which is several times faster than masking it.
EXCLUSION_PENALTY = 1e15

# Empty top-k lists cannot prune anything, so seed them from a small chunk of candidates, then grow the chunk size.
INITIAL_SCAN_ROWS = 1024
SCAN_GROWTH_FACTOR = 5


@dataclass(frozen=True)
class SearchSizes:
    """Block sizes and strategy thresholds for a search. None of them affects an exact result.

    A tile is `query_block` by `candidate_block` rows. Candidates that span several tiles are streamed instead,
    `sweep_block` rows at a time, once both sides of a group reach `sweep_from`. A group is partitioned into cells of
    about `cell_rows` once both sides reach `index_from`, recursively up to `index_levels` deep. Cells are large
    because a query is replicated for each cell it probes.
    """

    query_block: int = 8192
    candidate_block: int = 16_384
    broadcast_queries: int = 512
    cell_rows: int = 1_000_000
    index_from: int = 8_000_000
    index_levels: int = 3
    sweep_block: int = 32_768
    sweep_from: int = 512

    def sweeps(self, grid: TileGrid) -> bool:
        return grid.splits_right and grid.depth >= self.sweep_from


@dataclass(frozen=True)
class RankingPreference:
    """Custom scoring and exclusion rules for a top-k search.

    A pair's score is the positive `weight` times its similarity plus the candidate's `bonus` column,
    which must not exceed `bonus_limit`. `barred(queries, candidates)` returns a mask of the pairs to
    exclude. `columns` lists the candidate columns that these rules read.
    """

    weight: float
    bonus_limit: float
    barred: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]
    columns: tuple[str, ...]


def products(queries: pa.RecordBatch, candidates: pa.RecordBatch) -> Iterator[Chunk]:
    """Yield query chunks with their similarities to all `candidates`. Each matrix overwrites the previous one."""
    vectors = to_matrix(candidates["vector"])
    buffer = np.empty((min(PRODUCT_ROWS, queries.num_rows), len(vectors)))
    for start in range(0, queries.num_rows, PRODUCT_ROWS):
        chunk = queries.slice(start, PRODUCT_ROWS)
        yield chunk, np.matmul(
            to_matrix(chunk["vector"]), vectors.T, out=buffer[: chunk.num_rows]
        )


def find_self_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where a query and a candidate have the same id."""
    columns = pc.index_in(queries["query_id"], candidates["id"])
    return np.flatnonzero(to_values(columns.is_valid())), to_values(columns.drop_null())


def iter_similarity_chunks(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> Iterator[Chunk]:
    """Yield the chunks from `products` with self-matches set to negative infinity."""
    for chunk, similarities in products(queries, candidates):
        similarities[find_self_matches(chunk, candidates)] = -np.inf
        yield chunk, similarities


def compute_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Compute keys that sort each row by score at ranking precision, with ties going to the lower column index.

    Each key is the rounded score minus a fraction that encodes the column index, so keys are unique within a row.
    """
    keys = scores * RANKING_SCALE
    np.rint(keys, out=keys)
    keys -= np.arange(scores.shape[1], dtype=np.float64) * (1 / scores.shape[1])
    return keys


def thin_copies(
    vectors: DataFrame,
    on: Sequence[str],
    most: int,
    thin: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `thin` to the rows whose vector may occur more than `most` times in its group.

    Duplicates are detected by hash, so all other vectors stay in place.
    """
    hashed = vectors.withColumn("_hash", F.xxhash64(*on, "vector"))
    frequent_hashes = broadcast_if_small(
        hashed.groupBy("_hash").count().where(F.col("count") > most).select("_hash")
    )
    if frequent_hashes.isEmpty():
        return vectors
    duplicates, others = (
        hashed.join(frequent_hashes, "_hash", how).drop("_hash")
        for how in ("semi", "anti")
    )
    return others.unionByName(materialise(thin(duplicates)))


def scan_above_threshold(
    queries: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    threshold: float | Column,
    kernel: Kernel,
    schema: StructType,
    sizes: SearchSizes = SearchSizes(),
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run `kernel` on tiles that cover every pair with a similarity of at least `threshold` exactly once.

    The threshold may be a query column. For large groups, `deduplicate`, if given, first merges duplicate
    candidates.
    """
    grid = TileGrid(queries, candidates, on, sizes.query_block, sizes.candidate_block)
    queries_with_threshold = queries.withColumn("floor", F.lit(threshold))
    if grid.depth >= sizes.index_from:
        cells = CellIndex.of(candidates, on, sizes.cell_rows, deduplicate)
        queries = cells.within_reach(queries_with_threshold)
        candidates = cells.members
        on = cells.on
    elif sizes.sweeps(grid):
        queries = queries_with_threshold
        candidates = deduplicate(candidates) if deduplicate else candidates
    else:
        return grid.map(kernel, schema)
    sweep = Sweep(queries, candidates, on, sizes.sweep_block, "query_id")
    return sweep.map(partial(StatelessProcessor, with_prefilter(kernel)), schema)


class TopK:
    """Finds the top `k` candidates for each query. Any index it builds is reused by later searches.

    Both sides may store `vector` in a compact form, which `unpack` replaces with the unit vector as the last column.
    """

    def __init__(
        self,
        candidates: DataFrame,
        on: Sequence[str],
        k: int,
        preference: RankingPreference | None = None,
        sizes: SearchSizes = SearchSizes(),
        unpack: Unpack = as_they_are,
    ):
        self._candidates = candidates
        self._on = list(on)
        self._k = k
        self._unpack = unpack
        self._preference = preference
        self._sizes = sizes
        self._is_indexed = False
        self._listed = [name for name in candidates.columns if name != "vector"]

    @classmethod
    def through(
        cls, cells: CellIndex, k: int, sizes: SearchSizes = SearchSizes()
    ) -> TopK:
        """Create a search over an existing cell index, which is used regardless of the number of queries."""
        search = cls(cells.members.drop(cells.on[-1]), cells.on[:-1], k, sizes=sizes)
        search._cells, search._is_indexed = cells, True
        return search

    def search(
        self, queries: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per query and top-k candidate, with ties going to the lower id.

        Rows contain `query_id`, the query's `passthrough_columns`, the candidate's columns, `similarity`, `score`
        and `place`. Individual queries can request fewer results through a `k` column.
        """
        if "k" not in queries.columns:
            queries = queries.withColumn("k", F.lit(self._k))
        unbounded_queries = queries.withColumn("bar", F.lit(float("-inf")))
        kept = ["query_id", "k", *passthrough_columns]
        if self._is_indexed:
            matches = self._through_index(unbounded_queries, kept)
            is_final = False
        else:
            matches, is_final = self._contenders(unbounded_queries, kept)
        if not is_final:
            merged = top_k_per_group(
                matches, ["query_id"], [ranking_key("score").desc(), "id"], self._k
            )
            matches = merged.where("place <= k")
        return matches.drop("k")

    def _contenders(
        self, queries: DataFrame, kept: list[str]
    ) -> tuple[DataFrame, bool]:
        """Return each tile's top candidates scoring at least the query's `bar`, and whether each query had one tile.

        A small query set is broadcast against large groups to avoid shuffling the candidates.
        """
        sizes, preference = self._sizes, self._preference
        grid = TileGrid(
            queries,
            self._candidates,
            self._on,
            sizes.query_block,
            sizes.candidate_block,
        )
        match_schema = build_output_schema(
            self._candidates, self._listed, "similarity double, score double, place int"
        )
        schema = StructType(
            [queries.schema[name] for name in kept] + match_schema.fields
        )
        kernel = _make_top_k_kernel(preference, kept, self._listed)
        if "floor" in queries.columns:
            kernel = with_prefilter(kernel)
        kernel = _with_unpacking(kernel, self._unpack)
        if grid.splits_right and grid.left_count <= sizes.broadcast_queries:
            query_groups = GroupSummaries(queries, self._on, sizes.broadcast_queries)
            return (
                query_groups.apply(
                    self._candidates,
                    lambda candidates, query_batch: kernel(query_batch, candidates),
                    schema,
                ),
                False,
            )
        if grid.depth >= sizes.index_from and sizes.index_levels:
            return self._through_index(self._unpacked(queries), kept), False
        if not sizes.sweeps(grid):
            return grid.map(kernel, schema), not grid.splits_right
        sweep = Sweep(
            queries,
            self._thinned(self._candidates),
            self._on,
            sizes.sweep_block,
            "query_id",
        )
        make_accumulator = partial(
            TopKAccumulator, kept=kept, listed=self._listed, preference=preference
        )
        return (
            sweep.map(make_accumulator, schema, self._unpack),
            not sweep.splits_passing,
        )

    def _through_index(self, queries: DataFrame, kept: list[str]) -> DataFrame:
        """Search each query's own cell first, then use its k-th score as the threshold for pruning other cells."""
        preference = self._preference
        min_score = F.col("bar")
        own_cell_matches = materialise(self._in_cells(self._cells.home(queries), kept))
        kth_scores = (
            own_cell_matches.where("place = k")
            .groupBy("query_id")
            .agg(F.max("score").alias("last"))
        )
        bounded_queries = (
            queries.join(broadcast_if_small(kth_scores), "query_id", "left")
            .withColumn("bar", F.greatest("bar", "last"))
            .withColumn(
                "floor",
                (
                    (min_score - preference.bonus_limit) / preference.weight
                    if preference
                    else min_score
                ),
            )
        )
        if self._cells.members_of:
            return self._among_reached(materialise(bounded_queries.drop("last")), kept)
        probes = self._cells.within_reach(bounded_queries.drop("last"), skip_home=True)
        return own_cell_matches.unionByName(self._in_cells(probes, kept)).drop(
            self._cells.on[-1]
        )

    def _among_reached(self, queries: DataFrame, kept: list[str]) -> DataFrame:
        """Search all unpruned cells together, as stored cells are too small to justify replicating a query for each."""
        candidates = self._cells.members_of(self._cells.within_reach(queries)).drop(
            self._cells.on[-1]
        )
        search = TopK(
            candidates,
            self._on,
            self._k,
            self._preference,
            replace(self._sizes, index_levels=0),
        )
        return search._contenders(queries, kept)[0]

    def _in_cells(self, probes: DataFrame, kept: list[str]) -> DataFrame:
        load_members = self._cells.members_of
        search = (
            self._among(load_members(probes)) if load_members else self._within_cells
        )
        return search._contenders(probes, kept)[0]

    def _thinned(self, candidates: DataFrame) -> DataFrame:
        """Keep the first k + 1 of each set of duplicate candidates, since the rest can never rank in the top k."""
        ranking_columns = self._preference.columns if self._preference else ()
        max_duplicates = self._k + 1
        dedup_key = [F.xxhash64("vector"), *self._on, *ranking_columns, "vector"]

        def limit_duplicates(duplicates: DataFrame) -> DataFrame:
            return top_k_per_group(duplicates, dedup_key, ["id"], max_duplicates).drop(
                "place"
            )

        return thin_copies(candidates, self._on, max_duplicates, limit_duplicates)

    def _unpacked(self, df: DataFrame) -> DataFrame:
        """Unpack the unit vectors, which are needed to assign rows to cells."""
        on, unpack = self._on, self._unpack
        if unpack is as_they_are:
            return df

        def unpack_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                unpack(rows) for batch in batches for _, rows in split_by_key(batch, on)
            )

        return materialise(
            df.mapInArrow(
                unpack_batches,
                build_output_schema(df, df.drop("vector").columns, "vector binary"),
            )
        )

    @cached_property
    def _cells(self) -> CellIndex:
        return CellIndex.of(
            self._unpacked(self._candidates),
            self._on,
            self._sizes.cell_rows,
            self._thinned,
        )

    @cached_property
    def _within_cells(self) -> TopK:
        return self._among(self._cells.members)

    def _among(self, members: DataFrame) -> TopK:
        sizes = replace(self._sizes, index_levels=self._sizes.index_levels - 1)
        return TopK(members, self._cells.on, self._k, self._preference, sizes)


class TopKAccumulator:
    """Tracks the running top-k candidates within a task. Each query has its own `k` and minimum score (`bar`).

    Once a query has k results, its k-th score raises the minimum, so more of the later candidates are pruned.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        kept: Sequence[str],
        listed: Sequence[str],
        preference: RankingPreference | None = None,
    ):
        self._kept = kept
        self._listed = listed
        self._preference = preference
        self._queries = queries.drop_columns("bar").append_column(
            "_row", pa.array(np.arange(queries.num_rows))
        )
        self._wanted = to_values(queries["k"])
        self._bars = to_values(queries["bar"]).copy()
        shape = queries.num_rows, self._wanted.max()
        self._lists = {
            "score": np.full(shape, -np.inf),
            "similarity": np.zeros(shape),
            "_seen": np.zeros(shape, "i4"),
        }
        self._seen, self._ids = [], np.empty(0, np.int64)
        self._best = _make_top_k_kernel(preference, ["_row"], ["_seen"])

    def meet(self, block: pa.RecordBatch) -> Iterable[Columns]:
        """Process a block of candidates, scoring in double precision only those that may reach a minimum score."""
        while block.num_rows:
            chunk_size = max(INITIAL_SCAN_ROWS, SCAN_GROWTH_FACTOR * len(self._ids))
            chunk = self._noted(block[:chunk_size])
            block = block[chunk_size:]
            for rows, columns in self._within_bars(to_matrix(chunk["vector"])):
                self._compare(rows, chunk.take(columns))
        return ()

    def compare_all(self, candidates: pa.RecordBatch) -> None:
        """Score all candidates without prefiltering, for when they are too similar to prune."""
        if candidates.num_rows:
            self._compare(np.arange(len(self._bars)), self._noted(candidates))

    def finish(self) -> Iterator[Columns]:
        """Yield the accumulated top-k results."""
        if not self._seen:
            return
        candidates = pa.concat_batches(self._seen)
        scores = self._lists["score"]
        in_top_k = (scores > -np.inf) & (
            np.arange(scores.shape[1]) < self._wanted[:, None]
        )
        for start in range(0, len(scores), PRODUCT_ROWS):
            rows, ranks = np.nonzero(in_top_k[start : start + PRODUCT_ROWS])
            matches = {
                name: values[start + rows, ranks]
                for name, values in self._lists.items()
            }
            candidate_columns = select_columns(
                candidates, self._listed, matches.pop("_seen")
            )
            yield select_columns(
                self._queries, self._kept, start + rows
            ) | candidate_columns | matches | {"place": ranks + 1}

    def _noted(self, candidates: pa.RecordBatch) -> pa.RecordBatch:
        """Buffer the candidates' output columns and assign each candidate a sequential index."""
        indices = pa.array(len(self._ids) + np.arange(candidates.num_rows))
        self._seen.append(candidates.select(self._listed))
        self._ids = np.append(self._ids, to_values(candidates["id"]))
        return candidates.append_column("_seen", indices)

    def _within_bars(
        self, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        preference = self._preference
        queries = to_matrix(self._queries["vector"])
        candidates_f32 = candidates.astype(np.float32)
        thresholds = (
            (self._bars - preference.bonus_limit) / preference.weight
            if preference
            else self._bars.copy()
        )
        thresholds_f32 = (thresholds - SKETCH_MARGIN).astype(np.float32)
        for rows, columns in iter_candidate_blocks(queries, thresholds, candidates):
            may_match = (
                queries[rows].astype(np.float32) @ candidates_f32[columns].T
                >= thresholds_f32[rows, None]
            )
            if (candidate_mask := may_match.any(axis=0)).any():
                yield rows[may_match.any(axis=1)], columns[candidate_mask]

    def _compare(self, rows: np.ndarray, candidates: pa.RecordBatch) -> None:
        queries = self._queries.take(rows).append_column(
            "bar", pa.array(self._bars[rows])
        )
        for matches in self._best(queries, candidates):
            if len(matches["place"]):
                self._merge(matches)

    def _merge(self, matches: Columns) -> None:
        rows, inverse = np.unique(to_values(matches["_row"]), return_inverse=True)
        max_k = self._lists["score"].shape[1]
        combined = {}
        for name, values in self._lists.items():
            new_values = np.full(
                (len(rows), matches["place"].max()),
                -np.inf if name == "score" else 0,
                values.dtype,
            )
            new_values[inverse, matches["place"] - 1] = matches[name]
            combined[name] = np.hstack([values[rows], new_values])
        order = np.lexsort(
            (self._ids[combined["_seen"]], -np.rint(combined["score"] * RANKING_SCALE))
        )[:, :max_k]
        for name, values in combined.items():
            self._lists[name][rows] = np.take_along_axis(values, order, axis=1)
        self._bars[rows] = np.maximum(
            self._bars[rows], self._lists["score"][rows, self._wanted[rows] - 1]
        )


def _with_unpacking(kernel: Kernel, unpack: Unpack) -> Kernel:
    return lambda queries, candidates: kernel(unpack(queries), unpack(candidates))


def _make_top_k_kernel(
    preference: RankingPreference | None, kept: Sequence[str], listed: Sequence[str]
) -> Kernel:
    def kernel(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[Columns]:
        candidates = candidates.sort_by("id")
        bonuses = to_values(candidates["bonus"]) if preference else None

        def compute_scores(
            similarities: np.ndarray, columns: np.ndarray | slice = slice(None)
        ) -> np.ndarray:
            return (
                preference.weight * similarities + bonuses[columns]
                if preference
                else similarities
            )

        for chunk, similarities in iter_similarity_chunks(queries, candidates):
            exclusion_mask = (
                preference.barred(chunk, candidates) if preference else None
            )
            k_per_query = to_values(chunk["k"])
            min_scores = np.rint(to_values(chunk["bar"]) * RANKING_SCALE)
            top_keys = _top_k_sort_keys(
                similarities, compute_scores, exclusion_mask, k_per_query.max()
            )
            is_eligible = (
                top_keys > np.maximum(min_scores - 1, -EXCLUSION_PENALTY / 2)[:, None]
            )
            rows, ranks = np.nonzero(
                is_eligible & (np.arange(top_keys.shape[1]) < k_per_query[:, None])
            )
            selected_keys = top_keys[rows, ranks]
            columns = np.rint(
                (np.ceil(selected_keys) - selected_keys) * candidates.num_rows
            ).astype(np.int64)
            top_similarities = similarities[rows, columns]
            yield (
                select_columns(chunk, kept, rows)
                | select_columns(candidates, listed, columns)
                | {
                    "similarity": top_similarities,
                    "score": compute_scores(top_similarities, columns),
                    "place": ranks + 1,
                }
            )

    return kernel


def _top_k_sort_keys(
    similarities: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    exclusion_mask: np.ndarray | None,
    k: int,
) -> np.ndarray:
    """Return the `k` largest sort keys of each row in descending order (see `compute_sort_keys`)."""
    num_rows, num_columns = similarities.shape
    cutoff = max(0, num_columns - k)
    step = max(1, CACHED_VALUES // num_columns)
    top_keys = np.empty((num_rows, num_columns - cutoff))
    for start in range(0, num_rows, step):
        rows = slice(start, start + step)
        keys = compute_sort_keys(score_fn(similarities[rows]))
        if exclusion_mask is not None:
            keys -= EXCLUSION_PENALTY * exclusion_mask[rows]
        keys.partition(cutoff, axis=1)
        top_keys[rows] = keys[:, cutoff:]
    return np.sort(top_keys, axis=1)[:, ::-1]
