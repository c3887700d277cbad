"""Brute-force reference implementation of the conversation trie, plus synthetic test conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa

CONVERSATIONS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def generate_turns(seed: int, num_conversations: int = 150) -> list[tuple]:
    """Generate conversations with long shared prefixes, nulls, tied turn numbers, and duplicate conversations and rows."""
    rng, rows = random.Random(seed), []
    messages = [
        ("user", "hi"),
        ("user", "héllo"),
        ("bot", "hi"),
        (None, None),
        ("", ""),
        ("us", "erhi"),
        ("bot", None),
    ]
    conversations = [rng.choices(messages, k=11)]
    for conv_id in rng.sample(
        [*range(-20, num_conversations), 2**40, 2**62], num_conversations
    ):
        base_turns = (
            conversations[0] if rng.random() < 1 / 3 else rng.choice(conversations)
        )
        conversations.append(
            base_turns[: rng.randint(0, 16)]
            + rng.choices(messages, k=rng.choice([0, 0, 1, 2, 6]))
        )
        turn = rng.choice([0, 0, -3, 10**12])
        for role, text in conversations[-1]:
            turn += rng.choice([1] * 30 + [0, 7])
            rows.append((conv_id, None if rng.random() < 0.01 else turn, role, text))
    rows += [
        *rng.sample(rows, 5),
        (None, 0, "user", "lost"),
        (900, 0, "bot", "x" * 300_000),
    ]
    rows += [
        (conv_id, turn, "user", str(turn))
        for conv_id in (1000, 1001)
        for turn in range(conv_id - 940)
    ]
    return rng.sample(rows, len(rows))


def sort_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv_id.items()
    }


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_node):
        children[node[:-1]].add(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def compute_node_stats(node: tuple, ids: list[int]) -> dict:
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        return {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": len(children[node]),
            "n_leaves": sum(
                not children[descendant] for descendant in get_subtree(node)
            ),
            "saved_tokens": sum(
                (len(ids_by_node[n]) - 1) * len(n[-1][1].encode())
                for n in get_subtree(node)
                if n
            ),
            "ends_sha256": sha256(terminal_ids.encode()).hexdigest(),
        }

    return [compute_node_stats(node, ids) for node, ids in ids_by_node.items()]
