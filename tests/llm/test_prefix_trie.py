"""Tests for the conversation prefix trie. All conversations are synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import frame, table, with_conflicting_columns, write_tables
from tests.llm.tries import (
    CONVERSATIONS_SCHEMA,
    sort_turns_by_conversation,
    generate_turns,
    reference_trie,
)
from touchline.llm import queries
from touchline.llm.prefix_trie import PrefixTrie, ordered_turns


def test_report_matches_brute_force(spark, tmp_path):
    rows = generate_turns(0)
    data_dir = write_tables(tmp_path, conversations=table(rows, CONVERSATIONS_SCHEMA))
    assert_same_rows(
        queries.conversation_trie(spark, data_dir),
        reference_trie(sort_turns_by_conversation(rows)),
    )


@pytest.mark.parametrize(("block_turns", "span"), [(1, 1000), (3, 5)])
def test_report_is_unaffected_by_block_size_span_and_extra_columns(
    spark, block_turns, span
):
    rows = generate_turns(block_turns)
    conversations_df = with_conflicting_columns(
        frame(spark, rows, CONVERSATIONS_SCHEMA),
        "depth",
        "digest",
        "count",
        "span",
        "tie",
    )
    trie = PrefixTrie.of(ordered_turns(conversations_df, span), block_turns, span)
    assert_same_rows(trie.report(), reference_trie(sort_turns_by_conversation(rows)))


def test_node_texts_reconstruct_conversations_and_match_root_saved_tokens(spark):
    rows = generate_turns(4)
    conversations_df = with_conflicting_columns(
        frame(spark, rows, CONVERSATIONS_SCHEMA), "depth", "digest"
    )
    turns_df = ordered_turns(conversations_df)
    turns_by_conv_id = sort_turns_by_conversation(rows)
    trie = PrefixTrie.of(turns_df)
    nodes = {
        (node.conv_id, node.depth): node
        for node in trie.node_texts(turns_df, conversations_df).collect()
    }

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(*node_key)
        for conv_id, *node_key in trie.ends.collect()
    } == turns_by_conv_id
    root = nodes.pop((min(turns_by_conv_id), 0))
    total_bytes = sum(
        len(text.encode()) for turns in turns_by_conv_id.values() for _, text in turns
    )
    assert (
        root.text is None
        and total_bytes - sum(len(node.text.encode()) for node in nodes.values())
        == root.saved_tokens
    )


def test_duplicate_conversations_share_one_path_and_terminal_node(spark):
    rows = [
        (conv_id, turn, "user", "same") for conv_id in (7, 8, 9) for turn in range(5)
    ]
    trie = PrefixTrie.of(ordered_turns(frame(spark, rows, CONVERSATIONS_SCHEMA)))
    assert_same_rows(trie.report(), reference_trie(sort_turns_by_conversation(rows)))
    assert sorted(trie.ends.collect()) == [(7, 7, 5), (8, 7, 5), (9, 7, 5)]


def test_empty_input_produces_no_nodes(spark):
    assert (
        PrefixTrie.of(ordered_turns(frame(spark, [], CONVERSATIONS_SCHEMA)))
        .report()
        .collect()
        == []
    )
