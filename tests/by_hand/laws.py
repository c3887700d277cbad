"""Invariant checks for approximate and model-based results. Each function validates the query of the same name."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from tests.by_hand import Data, group_rows, only
from tests.by_hand.names import valid_stat_rows
from tests.by_hand.players import (
    ROLES,
    cosine_similarity_matrix,
    metric_names,
    predict_market_values,
    get_priced_entries,
    get_role,
    iter_season_vectors,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from touchline.queries.sql import build_statement


def approx_distinct_players(data: Data, rows: list[dict]) -> None:
    unmapped = Data(data.folder)
    unmapped["code_maps"] = []
    cube_masks = ({}, {"season": None}, {"comp": None}, {"season": None, "comp": None})
    groups = group_rows(
        (line | mask for line in valid_stat_rows(unmapped) for mask in cube_masks),
        "season",
        "comp",
    )
    assert len(rows) == len(groups)
    for row in rows:
        lines = groups[row["season"], row["comp"]]
        exact_count = len(group_rows(lines, "player", "nation", "born"))
        assert row["stat_lines"] == len(lines)
        assert abs(row["players"] - exact_count) <= max(3, 0.05 * exact_count)


def approx_metric_quantiles(data: Data, rows: list[dict]) -> None:
    rows_by_key = {(row["season"], row["role"], row["metric"]): row for row in rows}
    entries_with_role = [
        entry | {"role": get_role(entry)}
        for entry in data["player_seasons"]
        if entry["pos"] is not None
    ]
    for key, entries in group_rows(entries_with_role, "season", "role").items():
        for metric in metric_names(data["player_seasons"][0]):
            values = np.array([entry[metric] for entry in entries], float)
            values = values[np.isfinite(values)]
            if len(values):
                row = rows_by_key.pop((*key, metric))
                assert row["entries"] == len(values)
                for percentile in (10, 50, 90, 99):
                    estimate = row[f"p{percentile}"]
                    q = percentile / 100
                    assert estimate in values
                    assert (values < estimate).sum() <= (q + 0.005) * len(values) + 1
                    assert (values <= estimate).sum() >= (q - 0.005) * len(values) - 1
    assert not rows_by_key


def approx_player_neighbours(data: Data, rows: list[dict]) -> None:
    neighbours_by_id = group_rows(
        sorted(rows, key=lambda row: row["place"]), "entry_id"
    )
    for entries, vectors in iter_season_vectors(data):
        similarities = cosine_similarity_matrix(vectors)
        k = min(50, len(entries) - 1)
        hits = 0
        np.fill_diagonal(similarities, -np.inf)
        index_by_id = {entry["entry_id"]: index for index, entry in enumerate(entries)}
        for entry_id, index in index_by_id.items():
            neighbours = neighbours_by_id[(entry_id,)]
            neighbour_indices = [index_by_id[row["neighbour_id"]] for row in neighbours]
            exact_scores = similarities[index, neighbour_indices]
            assert (
                min(1, k) <= len(set(neighbour_indices)) == len(neighbour_indices) <= k
            )
            assert [row["place"] for row in neighbours] == list(
                range(1, len(neighbours) + 1)
            )
            assert np.allclose(
                [row["similarity"] for row in neighbours],
                exact_scores,
                rtol=0,
                atol=1e-12,
            )
            assert np.lexsort(
                (neighbour_indices, -exact_scores.round(9))
            ).tolist() == list(range(len(neighbour_indices)))
            hits += (exact_scores >= np.sort(similarities[index])[-k] - 1e-9).sum()
        assert hits >= 0.9 * k * len(entries)


def approx_replaceability(data: Data, rows: list[dict]) -> None:
    rows_by_id = {row["entry_id"]: row for row in rows}
    errors = []
    for entries, vectors in iter_season_vectors(data):
        values = np.array([entry["market_value"] for entry in entries], float)
        value_ratios = np.divide(
            predict_market_values(data, entries),
            values,
            out=np.ones_like(values),
            where=values != 0,
        )
        is_relevant = (
            0.99 * cosine_similarity_matrix(vectors)
            + 0.01 * np.where(value_ratios >= 1, 1, value_ratios - 1)
            > 0.85
        )
        for index, entry in enumerate(entries):
            if 15 < (entry["min_90"] or 0) < np.inf:
                row, is_candidate = rows_by_id.pop(entry["entry_id"]), np.isfinite(
                    values
                ) & (np.arange(len(entries)) != index)
                assert (row["candidates"], row["squad"]) == (
                    is_candidate.sum(),
                    entry["squad"],
                )
                assert (row["relevant_share"] is None) == (not is_candidate.any())
                errors += (
                    [
                        abs(
                            row["relevant_share"]
                            - is_relevant[index, is_candidate].mean()
                        )
                    ]
                    if is_candidate.any()
                    else []
                )
    assert not rows_by_id
    assert np.quantile(errors, 0.99) <= 0.02 and max(errors) <= 0.05


def player_style_clusters(data: Data, rows: list[dict]) -> None:
    rows_by_id = {row["entry_id"]: row for row in rows}
    assert len(rows) == len(data["player_seasons"])
    for entries, vectors in iter_season_vectors(data):
        labels = np.array(
            [rows_by_id[entry["entry_id"]]["cluster_no"] for entry in entries]
        )
        assert (
            list(dict.fromkeys(labels)) == list(range(labels.max() + 1))
            and labels.max() < 8
        )
        assert len(
            {(vector.tobytes(), label) for vector, label in zip(vectors + 0.0, labels)}
        ) == len(np.unique(vectors, axis=0))
        centroids = [
            vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)
        ]
        distances = np.array(
            [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
        )
        assigned_distances = distances[labels, np.arange(len(labels))]
        assert_allclose(
            [rows_by_id[entry["entry_id"]]["distance"] for entry in entries],
            assigned_distances,
            atol=1e-9,
        )
        assert (assigned_distances <= distances.min(axis=0) + 1e-9).mean() >= 0.98
        roles = np.array(
            [get_role(entry) if get_role(entry) in ROLES else "" for entry in entries]
        )
        role_inertia = sum(
            vectors[roles == role].var(axis=0).sum() * (roles == role).sum()
            for role in set(roles)
        )
        assert (assigned_distances**2).sum() <= role_inertia + 1e-9


def feature_components(data: Data, rows: list[dict]) -> None:
    rows_by_id = {row["entry_id"]: row for row in rows}
    assert len(rows) == len(data["player_seasons"])
    for entries, vectors in iter_season_vectors(data):
        scores, norms, retained_shares = (
            np.array([rows_by_id[entry["entry_id"]][name] for entry in entries])
            for name in ("scores", "centred_norm", "kept_share")
        )
        centred = vectors - vectors.mean(axis=0)
        u, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
        expected = np.pad(u * singular_values, ((0, 0), (0, 16)))[:, :16]
        assert_allclose(
            scores,
            expected * np.where((scores * expected).sum(axis=0) < 0, -1, 1),
            atol=1e-7,
        )
        assert_allclose(norms, np.linalg.norm(centred, axis=1), atol=1e-9)
        assert_allclose(retained_shares * norms**2, (scores**2).sum(axis=1), atol=1e-9)
        assert (retained_shares[norms == 0] == 1).all()


def role_imputation(data: Data, rows: list[dict]) -> None:
    latest_season = max(entry["season"] for entry in data["player_seasons"])
    known_roles = {
        entry["entry_id"]: get_role(entry) if get_role(entry) in ROLES else None
        for entry in data["player_seasons"]
    }
    expected_ids = [
        e["entry_id"]
        for e in data["player_seasons"]
        if e["season"] == latest_season or not known_roles[e["entry_id"]]
    ]
    assert sorted(row["entry_id"] for row in rows) == sorted(expected_ids)
    assert all(row["known_role"] == known_roles[row["entry_id"]] for row in rows)
    assert all(
        row["predicted_role"] in ROLES and 0.25 <= row["confidence"] <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row["predicted_role"] == row["known_role"]
                for row in rows
                if row["known_role"]
            ]
        )
        >= 0.8
    )


def value_model_training(data: Data, rows: list[dict]) -> None:
    latest_season = max(entry["season"] for entry in data["player_seasons"])
    holdout_ids = [
        entry["entry_id"]
        for entry in data["player_seasons"]
        if entry["season"] == latest_season
    ]
    assert sorted(row["entry_id"] for row in rows) == sorted(holdout_ids)
    _assert_beats_mean_baseline(
        rows,
        [
            entry
            for entry in get_priced_entries(data)
            if entry["season"] != latest_season
        ],
    )


def recommend_with_trained_model(data: Data, rows: list[dict]) -> None:
    value_by_id = {
        entry["entry_id"]: entry["market_value"] for entry in data["player_seasons"]
    }
    similar_players = run_duckdb_query(
        build_statement("similar_players_topk"), data.folder
    )
    candidates = [
        row | {"market_value": value_by_id[row["entry_id"]]} for row in similar_players
    ]
    columns = "request_id entry_id player squad similarity market_value"
    expected = [
        only(row, columns) for row in candidates if row["market_value"] is not None
    ]
    assert_same_rows([only(row, columns) for row in rows], expected)
    for row in rows:
        value_ratio = (
            row["predicted_value"] / row["market_value"] if row["market_value"] else 1
        )
        assert_allclose(row["valuation"], 1 if value_ratio >= 1 else value_ratio - 1)
        assert_allclose(
            row["success"], 0.99 * row["similarity"] + 0.01 * row["valuation"]
        )
    entry_groups = group_rows(rows, "entry_id").values()
    assert all(
        len({row["predicted_value"] for row in group}) == 1 for group in entry_groups
    )
    _assert_beats_mean_baseline(
        [group[0] for group in entry_groups], get_priced_entries(data)
    )
    for recommendations in group_rows(rows, "request_id").values():
        recommendations.sort(
            key=lambda row: (-round(row["success"], 9), row["entry_id"])
        )
        assert [row["place"] for row in recommendations] == list(
            range(1, len(recommendations) + 1)
        )


def _assert_beats_mean_baseline(rows: list[dict], train_entries: list[dict]) -> None:
    assert all(0 < row["predicted_value"] < np.inf for row in rows)
    pairs = [
        (row["market_value"], row["predicted_value"])
        for row in rows
        if (row["market_value"] or 0) > 0
    ]
    y_true, y_pred = np.log(pairs).T
    baseline = np.log([entry["market_value"] for entry in train_entries]).mean()
    assert np.linalg.norm(y_pred - y_true) <= 0.8 * np.linalg.norm(baseline - y_true)
