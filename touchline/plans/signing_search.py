"""Find the entry that represents the signed player, for each transfer and each starter at the buying club.

A transfer compares two search groups (the `circle` column) within a season: the buyer's starters, and the
valued entries with the signed player's name. Either can be heavily skewed by a catch-all club or a common
name. The smaller group's vectors are therefore replicated to the larger (`host`) group, which is
shuffled only once for all of its transfers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.scores import ScoreWeights
from touchline.operators.batches import Columns, to_matrix, to_values
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import top_k_per_group
from touchline.operators.tiles import TileGrid
from touchline.operators.vector_search import compute_sort_keys

CLUB, NAME = "club ", "name "
ASSIGNMENT_COLUMNS = ("entry_id", "squad", "valuation")
QUERY_BLOCK_ROWS = 512
CANDIDATE_BLOCK_ROWS = 2048


def assign_search_groups(
    transfers: DataFrame, starters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each required `entry_id` to its `host` groups, as a member or as a replica for a `transfer_id`.

    Transfers are joined to starters on `season` and `team`. Candidates at the `seller`, if any, are preferred.
    """
    members = starters.selectExpr(
        *ASSIGNMENT_COLUMNS, "season", f"'{CLUB}' || team AS circle"
    ).union(
        candidates.selectExpr(
            *ASSIGNMENT_COLUMNS, "season", f"'{NAME}' || player AS circle"
        )
    )
    group_sizes = members.groupBy("season", "circle").count()
    transfer_groups = transfers.selectExpr(
        "transfer_id",
        "season",
        "seller",
        f"'{CLUB}' || team AS club",
        f"'{NAME}' || player_in AS name",
    )
    for group_key in ("club", "name"):
        transfer_groups = lookup_join(
            transfer_groups,
            group_sizes.toDF("season", group_key, f"{group_key}_size"),
            ["season", group_key],
            "inner",
        )
    assignments = (
        transfer_groups.selectExpr(
            "*", "if(club_size >= name_size, club, name) AS host"
        )
        .selectExpr(
            "season",
            "host",
            "stack(2, if(host = club, name, club), transfer_id, seller, host, NULL, NULL)"
            " AS (circle, transfer_id, seller)",
        )
        .distinct()
    )
    return lookup_join(assignments, members, ["season", "circle"], "inner").select(
        *ASSIGNMENT_COLUMNS, "host", "transfer_id", "seller"
    )


def meetings(assigned_vectors: DataFrame) -> TileGrid:
    """Build a tile grid of each group's replicas and members, from `assign_search_groups` rows with unit vectors."""
    replicas = assigned_vectors.where("transfer_id IS NOT NULL")
    members = assigned_vectors.where("transfer_id IS NULL")
    return TileGrid(
        replicas, members, ["season", "host"], QUERY_BLOCK_ROWS, CANDIDATE_BLOCK_ROWS
    )


def find_top_candidates(
    grid: TileGrid, weights: ScoreWeights, for_cut_lists: bool
) -> DataFrame:
    """Find the best candidate (`id`) for each transfer and starter (`query_id`) in the grid built by `meetings`.

    Candidates are ranked by `merit`: those at the selling club first, then by success score. Truncating the lists
    may drop the best candidate, so `for_cut_lists` keeps every candidate that outranks all more similar ones.
    """
    seller_bonus = 4 * (abs(weights.similarity) + abs(weights.valuation)) + 1

    def score_candidates(
        batch: pa.RecordBatch, tiles: list[tuple[range, range]]
    ) -> Iterator[Columns]:
        ids, squads, valuations = (
            to_values(batch[name]) for name in ("id", "squad", "valuation")
        )
        for (
            transfer_id,
            seller,
            starter_idx,
            candidate_idx,
            similarities,
        ) in _iter_transfer_similarities(batch, tiles):
            is_at_seller = (squads[candidate_idx] == seller) & (seller is not None)
            is_not_self = ids[starter_idx, None] != ids[candidate_idx]
            scores = compute_sort_keys(
                weights.success(similarities, valuations[candidate_idx])
                + seller_bonus * is_at_seller
            )
            scores[~is_not_self] = -np.inf
            best_idx = np.nonzero(
                is_not_self & _best_candidate_mask(scores, similarities, for_cut_lists)
            )
            yield {
                "transfer_id": np.full(len(best_idx[0]), transfer_id),
                "query_id": ids[starter_idx[best_idx[0]]],
                "id": ids[candidate_idx[best_idx[1]]],
                "valuation": valuations[candidate_idx[best_idx[1]]],
                "similarity": similarities[best_idx],
                "merit": np.ceil(scores[best_idx]),
            }

    schema = StructType.fromDDL(
        "transfer_id long, id long, valuation double, query_id long, similarity double, merit double"
    )
    candidates = grid.map_in_bulk(score_candidates, schema)
    return (
        select_best_candidates(candidates)
        if grid.is_split and not for_cut_lists
        else candidates
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the candidate with the highest `merit` for each transfer and starter, breaking ties by lowest id."""
    return top_k_per_group(
        candidates, ["transfer_id", "query_id"], [F.desc("merit"), "id"], 1
    ).drop("place")


def _iter_transfer_similarities(
    batch: pa.RecordBatch, tiles: list[tuple[range, range]]
) -> Iterator[tuple]:
    """For each transfer in each tile, yield its id, seller, starter row indices, candidate row indices
    (sorted by id), and the starter-by-candidate similarity matrix."""
    ids, hosts, sellers = (to_values(batch[name]) for name in ("id", "host", "seller"))
    transfer_ids = to_values(batch["transfer_id"].fill_null(0))
    vectors = batch["vector"]
    for replicas, members in filter(all, tiles):
        start = replicas.start
        member_idx = np.array(members)
        replica_transfer_ids = transfer_ids[replicas]
        matrix = to_matrix(vectors[start : members.stop])
        for transfer_id in np.unique(replica_transfer_ids):
            replica_idx = start + np.flatnonzero(replica_transfer_ids == transfer_id)
            starter_idx, candidate_idx = (
                (member_idx, replica_idx)
                if hosts[start].startswith(CLUB)
                else (replica_idx, member_idx)
            )
            candidate_idx = candidate_idx[np.argsort(ids[candidate_idx])]
            yield transfer_id, sellers[
                replica_idx[0]
            ], starter_idx, candidate_idx, matrix[starter_idx - start] @ matrix[
                candidate_idx - start
            ].T


def _best_candidate_mask(
    scores: np.ndarray, similarities: np.ndarray, for_cut_lists: bool
) -> np.ndarray:
    """Return a mask of each row's top score or, with `for_cut_lists`, its running maxima by descending similarity."""
    if not for_cut_lists:
        return scores == scores.max(axis=1, keepdims=True)
    sort_order = np.argsort(-compute_sort_keys(similarities), axis=1)
    running_max = np.empty_like(scores)
    np.put_along_axis(
        running_max,
        sort_order,
        np.maximum.accumulate(np.take_along_axis(scores, sort_order, 1), 1),
        1,
    )
    return scores == running_max
