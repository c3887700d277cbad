"""Reference node degrees and connected components, computed from a dense adjacency matrix."""

from __future__ import annotations

import numpy as np


def degrees_and_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple[int, int | None]]:
    """Return each node's degree, excluding self-loops, and the minimum non-null id in its component."""
    identity = np.eye(len(ids), dtype=bool)
    reachable = adjacency | identity
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    component_ids = [
        min(
            (ids[node] for node in np.flatnonzero(mask) if ids[node] is not None),
            default=None,
        )
        for mask in reachable
    ]
    return list(zip((adjacency & ~identity).sum(axis=1).tolist(), component_ids))
