"""Aligning the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B).

Both spell a space and then the text. The byte offsets at which a token of each ends cut the two sequences into
*groups*, and every A token is *linked* with every B token of its group. A pair of ids is counted once for each
document in which it is linked.

Most groups are one token on either side, with the same bytes. An array gives each A id its *twin*, the B id with
the same bytes, so those groups are recognised by one comparison and counted in a vector as long as the vocabulary.
Only the links of the other, irregular groups are spelt out as pairs and shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    lists,
    offsets_of,
    run_start_mask,
    segment_ids,
    slices_by_size,
    ranges,
    to_struct_array,
    sums,
)
from touchline.llm.bpe import ENCODING_BLOCK_BYTES, Vocabulary
from touchline.llm.counting import combine_partial_counts, frequent_from
from touchline.llm.piece_model import PieceModel, add_prefix_space
from touchline.llm.texts import TextBuffer, map_texts, with_struct_fields
from touchline.operators.joins import lookup_join, never_broadcast
from touchline.operators.summaries import summarise_groups
from touchline.session import materialise_as_table

ENCODINGS_SCHEMA = "struct<a_ids array<int>, b_ids array<int>>"
STAT_COLUMNS = ("n_links", "n_best", "count_sum")
TOKENS_PER_BATCH = 1 << 16
# Maximum number of the most frequent irregular pairs (16 bytes each) to look up map-side. The rest are joined.
FREQUENT_PAIRS = 500_000
# Bits per id in a packed key. From high to low bits, the layout is: row index, A id, B id.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1


class TokenLinks(NamedTuple):
    """Linked id pairs, each with its row index and its number of occurrences within one group."""

    rows: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    times: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return self.a_ids << ID_BITS | self.b_ids

    def where(self, mask: np.ndarray) -> TokenLinks:
        return TokenLinks(*(values[mask] for values in self))


class TokenBytes:
    """Token byte lengths for both tokenizers, and each A id's exact match in B (-1 if it has none).

    If two B ids have the same bytes, the higher id is used, because byte pieces come first and are only a fallback.
    """

    def __init__(self, a: Vocabulary, b: PieceModel):
        if max(len(a.spellings), len(b.spellings)) > ID_MASK:
            raise ValueError(f"a vocabulary may have at most {ID_MASK} ids")
        self.a_widths, self.b_widths = (
            pc.binary_length(tokenizer.spellings).to_numpy() for tokenizer in (a, b)
        )
        b_id_by_token = {
            token: token_id
            for token_id, token in enumerate(b.spellings.to_pylist())
            if token
        }
        self.twins = np.array(
            [b_id_by_token.get(token, -1) for token in a.spellings.to_pylist()]
        )

    def group_sizes(
        self, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of A and B tokens in each group. Both sequences must decode to the same bytes."""
        a_ends = np.cumsum(self.a_widths[a_ids])
        b_ends = np.cumsum(self.b_widths[b_ids])
        boundary_counts = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        boundary_counts[a_ends] = 1
        boundary_counts[b_ends] += 1
        return tuple(
            np.diff(np.flatnonzero(boundary_counts[ends] == 2), prepend=-1)
            for ends in (a_ends, b_ends)
        )

    def links(
        self, a_lists: pa.Array, b_lists: pa.Array
    ) -> tuple[TokenLinks, TokenLinks]:
        """Return the exact-match links and the irregular links. A pair may repeat within a row, once per group."""
        a_ids, b_ids = (
            id_lists.flatten().to_numpy().astype(np.int64)
            for id_lists in (a_lists, b_lists)
        )
        a_sizes, b_sizes = self.group_sizes(a_ids, b_ids)
        a_starts = offsets_of(a_sizes)[:-1]
        b_starts = offsets_of(b_sizes)[:-1]
        rows = segment_ids(_lengths(a_lists))[a_starts]

        # If a group's first tokens match exactly, they end at the same offset, so the group has no other tokens.
        first_links = TokenLinks(
            rows, a_ids[a_starts], b_ids[b_starts], np.ones(len(rows), np.int64)
        )
        is_regular = self.twins[first_links.a_ids] == first_links.b_ids
        a_groups, a_ids, a_counts = _distinct_per_group(a_ids, a_sizes, ~is_regular)
        b_groups, b_ids, b_counts = _distinct_per_group(b_ids, b_sizes, ~is_regular)
        fanout = np.bincount(b_groups, minlength=len(rows))
        a_idx = segment_ids(fanout[a_groups])
        b_idx = ranges(offsets_of(fanout)[a_groups], fanout[a_groups])
        cross_links = TokenLinks(
            rows[a_groups[a_idx]],
            a_ids[a_idx],
            b_ids[b_idx],
            a_counts[a_idx] * b_counts[b_idx],
        )

        # Irregular groups can also link exact matches. Merge them with the rest to avoid double-counting a document.
        is_exact_match = self.twins[cross_links.a_ids] == cross_links.b_ids
        exact_links = TokenLinks(
            *map(
                np.concatenate,
                zip(first_links.where(is_regular), cross_links.where(is_exact_match)),
            )
        )
        return exact_links, cross_links.where(~is_exact_match)


def encode_both(docs: DataFrame, a: Vocabulary, b: PieceModel) -> DataFrame:
    """Encode the full `text` with both tokenizers, adding or replacing `a_ids` and `b_ids`.

    Both are empty if the text is null, empty or does not round-trip, meaning it contains invalid UTF-8 or the
    marker U+2581. Rows are independent, so duplicate rows get identical ids and empty input gives empty output.
    """
    b_widths = TokenBytes(a, b).b_widths

    def encode_block(texts: TextBuffer) -> pa.Array:
        b_lists = b.encode(texts)
        decoded_sizes = sums(
            b_widths[b_lists.values.to_numpy()], b_lists.offsets.to_numpy()
        )
        if not (is_lossless := decoded_sizes == texts.sizes + (texts.sizes > 0)).all():
            return encode_block(
                TextBuffer.of(pc.if_else(is_lossless, texts.column(), None))
            )
        return to_struct_array(a_ids=a.encode(add_prefix_space(texts)), b_ids=b_lists)

    valid_text = F.try_validate_utf8(F.col("text").cast("string"))
    return with_struct_fields(
        docs,
        map_texts(
            encode_block, ENCODINGS_SCHEMA, ENCODING_BLOCK_BYTES, text=valid_text
        ),
    )


def with_groups(encoded_df: DataFrame, a: Vocabulary, b: PieceModel) -> DataFrame:
    """Add or replace `groups`: `a_ids` and `b_ids` split at shared token boundaries. Null lists give no groups."""
    token_bytes = TokenBytes(a, b)

    def split_into_groups(a_lists: pa.Array, b_lists: pa.Array) -> pa.Array:
        a_ids = a_lists.flatten()
        b_ids = b_lists.flatten()
        a_offsets, b_offsets = map(
            offsets_of, token_bytes.group_sizes(a_ids.to_numpy(), b_ids.to_numpy())
        )
        groups = to_struct_array(
            a_ids=lists(a_offsets, a_ids), b_ids=lists(b_offsets, b_ids)
        )
        return lists(np.searchsorted(a_offsets, offsets_of(_lengths(a_lists))), groups)

    return encoded_df.withColumn(
        "groups", _map_id_lists(split_into_groups, f"array<{ENCODINGS_SCHEMA}>")
    )


@dataclass(frozen=True)
class LinkCounts:
    """Document frequency of each linked pair of ids.

    `twin_counts` and `highest` are indexed by A id and hold its exact-match count and its maximum count with any B id.
    `irregular` is a materialised table of the remaining pairs, with columns `key` and `count`.
    """

    token_bytes: TokenBytes
    twin_counts: np.ndarray
    highest: np.ndarray
    irregular: DataFrame

    @classmethod
    def fit(cls, encoded_df: DataFrame, a: Vocabulary, b: PieceModel) -> LinkCounts:
        """Count the pairs linked in `a_ids` and `b_ids`. Duplicate rows each count; null lists are treated as empty."""
        token_bytes = TokenBytes(a, b)
        vocab_size = len(token_bytes.twins)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            exact_counts = np.zeros(vocab_size, np.int64)

            def count_block(
                a_lists: pa.Array, b_lists: pa.Array
            ) -> tuple[np.ndarray, np.ndarray]:
                exact_links, irregular_links = token_bytes.links(a_lists, b_lists)
                exact_counts[:] += np.bincount(
                    _deduplicate_per_row(exact_links.rows, exact_links.a_ids),
                    minlength=vocab_size,
                )
                return np.unique(
                    _deduplicate_per_row(irregular_links.rows, irregular_links.pairs),
                    return_counts=True,
                )

            blocks = (
                block
                for batch in batches
                for block in _iter_blocks(batch["a_ids"], batch["b_ids"])
            )
            for totals in combine_partial_counts(
                count_block(*block) for block in blocks
            ):
                yield totals.append_column(
                    "twins", pa.nulls(totals.num_rows, pa.list_(pa.int64()))
                )
            null_array = pa.nulls(1, pa.int64())
            yield pa.record_batch(
                {
                    "key": null_array,
                    "count": null_array,
                    "twins": lists([0, vocab_size], exact_counts),
                }
            )

        ids_df = encoded_df.select("a_ids", "b_ids")
        partial_df = materialise_as_table(
            ids_df.mapInArrow(
                count_partition, "key long, count long, twins array<long>"
            )
        )
        pairs_df = (
            partial_df.where("key IS NOT NULL")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        pairs_df = materialise_as_table(pairs_df)
        exact_df = summarise_groups(
            partial_df.where("key IS NULL").select("key", "twins"),
            ["key"],
            {"twins": np.add},
        )
        exact_counts = sum(
            (np.array(row["twins"], np.int64) for row in exact_df.collect()),
            np.zeros(vocab_size, np.int64),
        )
        irregular_maxima = (
            pairs_df.groupBy(F.shiftright("key", ID_BITS)).agg(F.max("count")).toArrow()
        )
        max_counts = exact_counts.copy()
        np.maximum.at(
            max_counts, *(column.to_numpy() for column in irregular_maxima.columns)
        )
        return cls(token_bytes, exact_counts, max_counts, pairs_df)

    def table(self) -> DataFrame:
        """Return each linked `a_id` and `b_id` with its `count`. `is_best` flags the A id's maximum, including ties."""
        spark = self.irregular.sparkSession
        a_ids = np.arange(len(self.highest))
        columns = {
            "a_id": a_ids,
            "b_id": self.token_bytes.twins,
            "count": self.twin_counts,
            "highest": self.highest,
        }
        vocab_df = spark.createDataFrame(pa.table(columns))
        irregular_df = self.irregular.selectExpr(
            f"shiftright(key, {ID_BITS}) AS a_id", f"key & {ID_MASK} AS b_id", "count"
        )
        pairs_df = irregular_df.join(
            F.broadcast(vocab_df.select("a_id", "highest")), "a_id"
        ).unionByName(vocab_df)
        return pairs_df.where("count > 0").selectExpr(
            "int(a_id)", "int(b_id)", "count", "count = highest AS is_best"
        )

    def score(
        self, encoded_df: DataFrame, max_frequent_pairs: int = FREQUENT_PAIRS
    ) -> DataFrame:
        """Replace `a_ids` and `b_ids` with `n_links`, `n_best` and `count_sum`.

        These are the row's number of links, the number whose count is the maximum for their A id (including ties),
        and the sum of all link counts. Unseen pairs only add to `n_links`. Exact matches and frequent pairs are
        looked up map-side; only rare pairs are joined, which avoids join skew. Other columns pass through unless
        they share a name with an output column.
        """
        min_count = frequent_from(self.irregular, max_frequent_pairs)
        frequent = self.irregular.where(F.col("count") >= min_count).toArrow()
        index = pd.Index(frequent["key"].to_numpy())
        counts = np.append(frequent["count"].to_numpy(), 0)
        token_bytes = self.token_bytes
        exact_counts = self.twin_counts
        max_counts = np.maximum(self.highest, 1)

        def score_block(a_lists: pa.Array, b_lists: pa.Array) -> pa.Array:
            exact_links, irregular_links = token_bytes.links(a_lists, b_lists)
            positions = index.get_indexer(irregular_links.pairs)
            totals = np.zeros((len(STAT_COLUMNS), len(a_lists)), np.int64)
            for links, count in (exact_links, exact_counts[exact_links.a_ids]), (
                irregular_links,
                counts[positions],
            ):
                for total, weight in zip(
                    totals, (1, count == max_counts[links.a_ids], count)
                ):
                    np.add.at(total, links.rows, links.times * weight)
            rare_links = irregular_links.where(positions < 0)
            rare_structs = to_struct_array(
                key=rare_links.pairs,
                times=rare_links.times,
                highest=max_counts[rare_links.a_ids],
            )
            rare_by_row = lists(
                offsets_of(np.bincount(rare_links.rows, minlength=len(a_lists))),
                rare_structs,
            )
            return to_struct_array(**dict(zip(STAT_COLUMNS, totals)), rare=rare_by_row)

        fields = [
            *(f"{name} long" for name in STAT_COLUMNS),
            "rare array<struct<key long, times long, highest long>>",
        ]
        stats = _map_id_lists(score_block, f"struct<{', '.join(fields)}>")
        passthrough_df = encoded_df.drop("a_ids", "b_ids", *STAT_COLUMNS)
        aliases = [f"_{i}" for i in range(len(passthrough_df.columns))]
        scored_df = (
            encoded_df.select(passthrough_df["*"], stats)
            .toDF(*aliases, "found")
            .select(*aliases, "found.*")
        )
        scored_df = self._with_rare_pairs(scored_df) if min_count > 1 else scored_df
        return scored_df.select(*aliases, *STAT_COLUMNS).toDF(
            *passthrough_df.columns, *STAT_COLUMNS
        )

    def _with_rare_pairs(self, scored_df: DataFrame) -> DataFrame:
        scored_df = materialise_as_table(
            scored_df.withColumn("line", F.monotonically_increasing_id())
        )
        rare_stats_df = (
            lookup_join(
                scored_df.select("line", F.inline("rare")),
                never_broadcast(self.irregular),
                ["key"],
                "inner",
            )
            .groupBy("line")
            .agg(
                F.expr("sum(if(count = highest, times, 0)) AS rare_best"),
                F.expr("sum(times * count) AS rare_sum"),
            )
        )
        updates = {
            "n_best": F.expr("n_best + nvl(rare_best, 0)"),
            "count_sum": F.expr("count_sum + nvl(rare_sum, 0)"),
        }
        return scored_df.join(rare_stats_df, "line", "left").withColumns(updates)


def _map_id_lists(
    kernel: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to `a_ids` and `b_ids` in an Arrow UDF, one block of rows at a time."""

    def apply_in_blocks(a_lists: pa.Array, b_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*block) for block in _iter_blocks(a_lists, b_lists)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)("a_ids", "b_ids")


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy()


def _iter_blocks(
    a_lists: pa.Array, b_lists: pa.Array
) -> Iterator[tuple[pa.Array, pa.Array]]:
    return (
        (a_lists[rows], b_lists[rows])
        for rows in slices_by_size(_lengths(a_lists) + 1, TOKENS_PER_BATCH)
    )


def _distinct_per_group(
    ids: np.ndarray, sizes: np.ndarray, group_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the selected groups' indices, distinct ids and counts. Deduplication keeps long unaligned runs small."""
    groups = np.flatnonzero(group_mask)
    packed_keys = (
        np.repeat(groups, sizes[groups]) << ID_BITS | ids[np.repeat(group_mask, sizes)]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return packed_keys >> ID_BITS, packed_keys & ID_MASK, counts


def _deduplicate_per_row(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    packed_keys = np.sort(rows << 2 * ID_BITS | keys)
    return packed_keys[run_start_mask(packed_keys)] & (1 << 2 * ID_BITS) - 1
