"""Build a prefix trie of conversation turns from digests of fixed-length blocks of turns.

Conversations are first grouped block by block: identical blocks with the same prefix are merged into one row.
A block without siblings is a linear chain whose nodes all inherit the block's aggregates. Only sibling blocks, which
share a prefix and then diverge, are split at turn boundaries and aggregated again.

A node is *owned* by the member conversation with the smallest id. The nodes a conversation owns form a *branch* that
runs to its last turn. A node's subtree consists of the full branches of its other members plus the rest of its own
branch. Subtree totals are therefore sums over members, and need one more aggregation regardless of the trie's depth.

Turns are identified by 128-bit hashes, so text is only shuffled to break ties on turn number. Every aggregation is
partially computed before its shuffle, and very long conversations are split into spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.llm.arrays import batch_by_size
from touchline.llm.texts import text_or_empty
from touchline.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from touchline.session import materialise_as_table

BLOCK_TURNS = 4
# A single task sorts at most this many turn numbers of a conversation.
SPAN_TURNS = 65_536
# The ids of conversations ending at a node are concatenated in ranges of 2**ID_RANGE_BITS.
ID_RANGE_BITS = 14

NODE_KEY = ["conv_id", "depth"]
OPERATORS = {"sum": "+", "bit_xor": "^"}


def ordered_turns(
    conversations_df: DataFrame, span_turns: int = SPAN_TURNS
) -> DataFrame:
    """Materialise (`conv_id`, `turn`, `role`, `text`) rows as `conv_id`, 1-based `depth`, `digest` and `bytes`.

    Null turns sort first, and ties are broken by role and then text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, rows with a null `conv_id` are dropped, and other columns are ignored.
    """
    turns_df = _with_turn_digests(conversations_df)
    ties_df = broadcast_if_small(
        turns_df.groupBy("conv_id", "turn").count().where("count > 1")
    )
    digests_df = lookup_join(
        turns_df, ties_df, ["conv_id", "turn"], nulls_match=True
    ).selectExpr(
        "conv_id",
        "turn",
        "digest",
        "bigint(octet_length(text)) AS bytes",
        "if(count > 1, struct(role, text), NULL) AS tie",
    )
    numbered_df = _with_preceding_totals(
        digests_df, ["turn", "tie"], "sum", {"earlier": "1"}, span_turns
    )
    return materialise_as_table(
        numbered_df.selectExpr("conv_id", "earlier + 1 AS depth", "digest", "bytes")
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, keyed by `depth` and its smallest member `conv_id`.

    `nodes` has the key columns, `parent_conv_id` (null for the root), `n_convs`, `n_children`, and the subtree
    totals `n_leaves` and `saved_tokens` (the bytes of text saved by storing each node only once).
    `ends` maps each conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns_df: DataFrame,
        block_turns: int = BLOCK_TURNS,
        span_turns: int = SPAN_TURNS,
    ) -> PrefixTrie:
        """Build the trie from the output of `ordered_turns`. `block_turns` and `span_turns` do not affect the result.

        A row with depth 0 only records that a conversation exists, which allows conversations with no turns.
        Empty input produces no nodes, not even the root.
        """
        if block_turns < 1:
            raise ValueError("a block must hold at least one turn")
        paths_df = materialise_as_table(
            _build_path_blocks(turns_df, block_turns, span_turns)
        ).withColumn("n_convs", F.lit(1))
        nodes_df = _nodes(paths_df, conv_id="min", n_convs="sum")
        nodes_df = materialise_as_table(
            nodes_df.withColumn("saved", F.expr("(n_convs - 1) * bytes"))
        )
        shared_df = nodes_df.where("n_convs > 1")
        owners_df = shared_df.selectExpr("node", "conv_id AS host")
        branches_df = nodes_df.groupBy("conv_id").agg(
            F.min("depth").alias("top"),
            F.max("depth").alias("bottom"),
            F.min_by("parent", "depth").alias("node"),
            F.sum("saved").alias("saved"),
        )
        branches_df = materialise_as_table(
            lookup_join(branches_df, owners_df, ["node"]).drop("node")
        )
        preceding_savings_df = _with_preceding_totals(
            shared_df.select(*NODE_KEY, "saved"),
            ["depth"],
            "sum",
            {"above": "saved"},
            span_turns,
        )

        last_nodes_df = paths_df.groupBy("conv_id").agg(
            F.expr("max(struct(start + size(turns) AS depth, exit AS node)) AS last")
        )
        ends_df = lookup_join(
            last_nodes_df.select("conv_id", "last.*"), owners_df, ["node"]
        )
        return cls(
            _with_subtree_stats(
                paths_df, branches_df, preceding_savings_df.select(*NODE_KEY, "above")
            ),
            ends_df.selectExpr(
                "conv_id AS member", "nvl(host, conv_id) AS conv_id", "depth"
            ),
        )

    def node_texts(self, turns_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
        """Return `nodes` with the `role` and `text` of each node's last turn (null for the root).

        Together with `ends`, this represents all conversations with shared prefixes deduplicated. `turns_df` must be
        the input the trie was built from, and `conversations_df` the corresponding input to `ordered_turns`.
        """
        texts_df = _with_turn_digests(conversations_df).drop("turn").distinct()
        node_digests_df = self.nodes.join(
            turns_df.where("depth > 0").select(*NODE_KEY, "digest"), NODE_KEY, "left"
        )
        return lookup_join(
            node_digests_df, never_broadcast(texts_df), ["conv_id", "digest"]
        ).drop("digest")

    def report(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a digest of the sorted, comma-separated ids that end at each node.

        A digest cannot be parallelised, so each is computed in one task, streaming its ids range by range
        instead of holding them all in memory.
        """
        by_range = self.ends.groupBy(
            *NODE_KEY, F.shiftright("member", ID_RANGE_BITS).alias("range")
        )
        members_df = by_range.agg(
            F.expr("array_join(sort_array(collect_list(member)), ',') AS members")
        )
        sorted_df = (
            members_df.repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "range")
            .drop("range")
        )
        digests_df = sorted_df.mapInArrow(
            _digest_members, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests_df, NODE_KEY, "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def _with_turn_digests(conversations_df: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns_df = conversations_df.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    return turns_df.selectExpr(
        "*",
        "struct(xxhash64(1, role, text) AS high, xxhash64(2, role, text) AS low) AS digest",
    )


def _with_preceding_totals(
    df: DataFrame,
    order_by: list[str],
    agg_func: str,
    totals: dict[str, str],
    span_turns: int,
) -> DataFrame:
    """Add each of `totals` as a running aggregate over the conversation's preceding rows.

    The first `order_by` column must be numeric and is used to split the conversation into spans. Each span is
    aggregated independently, then combined with the carry from the preceding spans.
    """
    spans_df = df.withColumn(
        "span", F.expr(f"greatest({order_by[0]}, 0) div {span_turns}")
    )

    def agg_preceding(expr: str, window: WindowSpec) -> Column:
        return F.expr(f"{agg_func}({expr})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    span_window = Window.partitionBy("conv_id", "span").orderBy(*order_by)
    totals_df = spans_df.withColumns(
        {
            name: F.zeroifnull(agg_preceding(expr, span_window))
            for name, expr in totals.items()
        }
    )
    if not df.where(F.col(order_by[0]) >= span_turns).isEmpty():
        span_aggs = [
            F.expr(f"{agg_func}({expr}) AS {name}") for name, expr in totals.items()
        ]
        carry_columns = [
            agg_preceding(name, Window.partitionBy("conv_id").orderBy("span")).alias(
                f"_{name}"
            )
            for name in totals
        ]
        carries_df = (
            spans_df.groupBy("conv_id", "span")
            .agg(*span_aggs)
            .select("conv_id", "span", *carry_columns)
        )
        combined_totals = {
            name: F.expr(f"{name} {OPERATORS[agg_func]} nvl(_{name}, 0)")
            for name in totals
        }
        totals_df = totals_df.join(carries_df, ["conv_id", "span"]).withColumns(
            combined_totals
        )
    return totals_df.select(*df.columns, *totals)


def _prefix_digest_sql(turns_expr: str) -> str:
    """Return SQL for a prefix digest, combining the preceding blocks' digest with the given turns of this block."""
    halves = [
        f"entry.{half} ^ {_block_hash_sql(half, turns_expr)} AS {half}"
        for half in ("high", "low")
    ]
    return f"if(size({turns_expr}) = 0, entry, struct({', '.join(halves)}))"


def _block_hash_sql(half: str, turns_expr: str) -> str:
    """Return SQL for a block's hash. It includes the block's position, so hashes can be combined in any order."""
    return f"xxhash64('{half}', start, {turns_expr})"


def _build_path_blocks(
    turns_df: DataFrame, block_turns: int, span_turns: int
) -> DataFrame:
    """Split conversations into blocks of the `turns` after depth `start`, with `entry` and `exit` prefix digests."""
    sorted_turns_expr = "sort_array(collect_list(if(depth > 0, struct(depth, digest, bytes), NULL))) AS turns"
    start_expr = f"greatest(depth - 1, 0) div {block_turns} * {block_turns} AS start"
    blocks_df = turns_df.groupBy("conv_id", F.expr(start_expr)).agg(
        F.expr(sorted_turns_expr)
    )
    hash_exprs = {half: _block_hash_sql(half, "turns") for half in ("high", "low")}
    return (
        _with_preceding_totals(blocks_df, ["start"], "bit_xor", hash_exprs, span_turns)
        .selectExpr("conv_id", "start", "turns", "struct(high, low) AS entry")
        .withColumn("exit", F.expr(_prefix_digest_sql("turns")))
    )


def _nodes(paths_df: DataFrame, **aggregations: str) -> DataFrame:
    """Return each `node` with its `parent`, `depth`, `bytes` and the given aggregations over its members."""
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in aggregations.items()
    ]
    blocks_df = paths_df.groupBy("entry", "exit", "start", "turns").agg(*agg_exprs)
    forks_df = (
        paths_df.groupBy("entry")
        .agg(F.count_distinct("exit").alias("siblings"))
        .where("siblings > 1")
    )

    def explode_blocks(join_type: str) -> DataFrame:
        return (
            lookup_join(blocks_df, forks_df.select("entry"), ["entry"], join_type)
            .withColumn(
                "taken", F.expr("explode(sequence(int(start > 0), size(turns)))")
            )
            .selectExpr(
                f"{_prefix_digest_sql('slice(turns, 1, taken)')} AS node",
                f"if(taken = 0, NULL, {_prefix_digest_sql('slice(turns, 1, taken - 1)')}) AS parent",
                "start + taken AS depth",
                "nvl(get(turns, taken - 1).bytes, 0) AS bytes",
                *aggregations,
            )
        )

    merged_siblings_df = (
        explode_blocks("semi")
        .groupBy("node", "parent", "depth", "bytes")
        .agg(*agg_exprs)
    )
    return explode_blocks("anti").unionByName(merged_siblings_df)


def _with_subtree_stats(
    paths_df: DataFrame, branches_df: DataFrame, preceding_savings_df: DataFrame
) -> DataFrame:
    """Return the nodes with subtree statistics. Interior nodes of an unshared branch need only block aggregates."""
    forks = branches_df.where("top > 0").groupBy(
        F.expr("host AS conv_id"), F.expr("top - 1 AS depth")
    )
    forks = forks.agg(F.count("*").alias("forks"))
    branch_ends_df = branches_df.withColumnRenamed("bottom", "depth").join(
        forks, NODE_KEY, "left"
    )
    weights_df = branch_ends_df.selectExpr(
        "conv_id", "saved", "bigint(forks IS NULL) AS n_leaves"
    )
    nodes_df = _nodes(
        lookup_join(paths_df, weights_df, ["conv_id"]),
        conv_id="min",
        n_convs="sum",
        saved="sum",
        n_leaves="sum",
    )

    node_attrs_df = branches_df.selectExpr("conv_id", "top AS depth", "host")
    for other_df in (
        branches_df.selectExpr("conv_id", "bottom AS depth", "1 AS stops"),
        forks,
        preceding_savings_df,
    ):
        node_attrs_df = node_attrs_df.unionByName(other_df, allowMissingColumns=True)
    node_attrs_df = node_attrs_df.groupBy(NODE_KEY).agg(
        *[F.max(name).alias(name) for name in node_attrs_df.columns[2:]]
    )
    return nodes_df.join(node_attrs_df, NODE_KEY, "left").selectExpr(
        *NODE_KEY,
        "if(depth = 0, NULL, nvl(host, conv_id)) AS parent_conv_id",
        "n_convs",
        "nvl(forks, 0) + 1 - nvl(stops, 0) AS n_children",
        "n_leaves",
        "if(n_convs > 1, saved - above, 0) AS saved_tokens",
    )


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(id_ranges: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(id_ranges)[-1].encode())
        for *_, members in id_ranges:
            hasher.update(f",{members}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node_key, compute_digest(id_ranges))
        for node_key, id_ranges in groupby(rows, lambda row: row[:2])
    )
    for chunk in batch_by_size(digests, lambda _: 1, 10_000):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=[*NODE_KEY, "ends_sha256"]
        )
