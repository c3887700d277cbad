"""Fuzzy name matching using an equi-join, with no false negatives.

Two names with a high similarity ratio differ by at most d insertions or deletions, where the *edit budget* d
depends on their length. If the alphabet is split into d + r classes, at least r have no edits, so both names
are identical once characters in all other classes are removed. These *signatures* are the join keys (based on
Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.spelling import block_ratio_column
from touchline.operators.batches import build_output_schema, split_by_key, to_list_array
from touchline.operators.frames import get_parallelism
from touchline.operators.joins import never_broadcast
from touchline.operators.tiles import TileGrid
from touchline.session import materialise_all

BLOCK_ROWS = 1024

# With a larger edit budget, some class would be empty in nearly every name, making its signature unselective.
MAX_SIGNATURE_EDITS = 20

# Any large odd number will do; hashes wrap around at 64 bits.
HASH_BASE = 1_000_000_007


def find_close_matches(
    sources: DataFrame, targets: DataFrame, on: Sequence[str], threshold: float
) -> DataFrame:
    """Return pairs of source `text` and target `match` whose block ratio (`score`) is above `threshold`."""
    max_length_ratio = (2 - threshold) / threshold

    def get_edit_budget(length: Column) -> Column:
        return F.greatest(
            F.lit(0), F.ceil(length * (max_length_ratio - 1) - 1e-9) - 1
        ).cast("int")

    length = F.length("text")
    edit_budgets = F.sequence(
        get_edit_budget(F.ceil(length / max_length_ratio)),
        get_edit_budget(F.floor(length * max_length_ratio)),
    )
    left, right = materialise_all(
        _build_signatures(
            sources.withColumn("budget", F.explode(edit_budgets)), on, "text"
        ),
        _build_signatures(
            targets.withColumn("budget", get_edit_budget(F.length("match"))),
            on,
            "match",
        ),
    )
    grid = TileGrid(
        left, never_broadcast(right), [*on, "reading"], BLOCK_ROWS, BLOCK_ROWS
    )
    within_budget = (
        F.call_function(
            "levenshtein",
            F.col("text"),
            F.col("match"),
            get_edit_budget(F.length("match")),
        )
        >= 0
    )
    pairs = grid.join().where(within_budget).select(*on, "text", "match").distinct()
    return pairs.withColumn("score", block_ratio_column("text", "match")).where(
        F.col("score") > threshold
    )


def _build_signatures(names: DataFrame, on: Sequence[str], name_col: str) -> DataFrame:
    """Return one signature hash (`reading`) per name, edit `budget` and combination of character classes.

    Each name explodes into many rows, so the input is repartitioned first.
    """
    passthrough_cols = [*on, name_col]

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (edit_budget,), rows in (
            group for batch in batches for group in split_by_key(batch, ["budget"])
        ):
            hashes = to_list_array(
                _hash_signatures(rows[name_col].to_pylist(), edit_budget)
            )
            yield rows.select(passthrough_cols).append_column("readings", hashes)

    hashed = names.repartition(get_parallelism(names), name_col).mapInArrow(
        hash_batches,
        build_output_schema(names, passthrough_cols, "readings array<long>"),
    )
    return hashed.select(*passthrough_cols, F.explode("readings").alias("reading"))


def _hash_signatures(names: list[str], edit_budget: int) -> np.ndarray:
    """Compute a polynomial hash for each name (row) and combination of character classes (column).

    Signatures use three classes for short names, two for longer ones and one for very long ones. This
    keeps the signature count near 30, with each long enough to be selective. Names of more than about
    a hundred characters are rare, so the edit budget alone serves as their signature.
    """
    if edit_budget > MAX_SIGNATURE_EDITS:
        return np.full((len(names), 1), edit_budget)
    subset_size = 3 if edit_budget <= 4 else 2 if edit_budget <= 8 else 1
    lengths = np.array([len(name) for name in names])
    offsets = np.append(0, np.cumsum(lengths))
    code_points = np.frombuffer("".join(names).encode("utf-32-le"), np.int32).astype(
        np.int64
    )
    powers = np.cumprod(np.full(lengths.max() + 1, HASH_BASE))
    hashes = []
    for subset_idx, class_subset in enumerate(
        combinations(range(edit_budget + subset_size), subset_size)
    ):
        is_selected = np.isin(code_points % (edit_budget + subset_size), class_subset)
        prefix_counts = np.append(0, np.cumsum(is_selected))
        positions = prefix_counts[1:] - np.repeat(prefix_counts[offsets[:-1]], lengths)
        prefix_sums = np.append(
            0, np.cumsum(is_selected * code_points * powers[positions])
        )
        hashes.append(np.diff(prefix_sums[offsets]) + (edit_budget << 32 | subset_idx))
    return np.column_stack(hashes)
