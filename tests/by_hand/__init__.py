"""Brute-force reference implementations for results that SQL cannot express. Independent of the library."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq


class Data(dict):
    """The tables in a data directory, lazily loaded as lists of dicts."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)

    def __missing__(self, name: str) -> list[dict]:
        self[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self[name]

    def code_list(self, name: str) -> dict[str, str]:
        return {
            row["raw_text"]: row["mapped_text"]
            for row in self["code_maps"]
            if row["map_name"] == name
        }

    def folder_of_names(self):
        ascii_map = self.code_list("ascii")
        return lambda text: (
            None
            if text is None
            else "".join(ascii_map.get(char, char) for char in text)
        )


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def only(row: dict, columns: str) -> dict:
    return {name: row[name] for name in columns.split()}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids
