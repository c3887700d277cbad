"""Reference feature vectors and market value models, computed with dense in-memory matrices."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests.by_hand import Data, components, group_rows, only

ROLES = ("GK", "DF", "MF", "FW")


def get_role(entry: dict) -> str | None:
    return entry["pos"] and entry["pos"][:2]


def metric_names(entry: dict) -> list[str]:
    return list(entry)[10:]


def build_feature_matrix(entries: list[dict], columns: list[str]) -> np.ndarray:
    values = np.array([[entry[name] for name in columns] for entry in entries], float)
    return np.nan_to_num(values, nan=0, posinf=0, neginf=0)


def iter_season_vectors(data: Data):
    """Yield each season's entries, sorted by id, with their min-max scaled feature vectors."""
    for entries in group_rows(
        sorted(data["player_seasons"], key=lambda entry: entry["entry_id"]), "season"
    ).values():
        positions = sorted(
            {entry["pos"] for entry in entries}, key=lambda pos: (pos is not None, pos)
        )
        one_hot_positions = [
            [entry["pos"] == pos for pos in positions] for entry in entries
        ]
        features = np.hstack(
            [build_feature_matrix(entries, metric_names(entries[0])), one_hot_positions]
        )
        ranges = np.ptp(features, axis=0)
        yield entries, np.divide(
            features - features.min(axis=0),
            ranges,
            out=np.zeros_like(features),
            where=ranges > 0,
        )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norm_products = np.outer(*[np.sqrt((vectors**2).sum(axis=1))] * 2)
    return np.divide(
        vectors @ vectors.T,
        norm_products,
        out=np.zeros_like(norm_products),
        where=norm_products > 0,
    )


def rank_neighbours(similarities: np.ndarray, index: int) -> list[int]:
    order = np.argsort(-similarities[index].round(9), kind="stable")
    return order[order != index].tolist()


def build_design_matrix(entries: list[dict], terms: list[str]) -> np.ndarray:
    def build_column(term: str) -> np.ndarray:
        if term in entries[0]:
            return build_feature_matrix(entries, [term])[:, 0]
        return np.array(
            [
                term in ("intercept", f"role={get_role(e)}", f"comp={e['comp']}")
                for e in entries
            ],
            float,
        )

    return np.column_stack([build_column(term) for term in terms])


def predict_market_values(data: Data, entries: list[dict]) -> np.ndarray:
    weights = {row["term"]: row["weight"] for row in data["value_model"]}
    return np.exp(build_design_matrix(entries, list(weights)) @ list(weights.values()))


def get_priced_entries(data: Data) -> list[dict]:
    return [
        entry for entry in data["player_seasons"] if (entry["market_value"] or 0) > 0
    ]


def player_feature_vectors(data: Data):
    for entries, vectors in iter_season_vectors(data):
        for entry, vector in zip(entries, vectors):
            yield only(entry, "entry_id season") | {
                "features": vector.tolist(),
                "norm": float(np.linalg.norm(vector)),
            }


def lookalike_groups(data: Data):
    for entries, vectors in iter_season_vectors(data):
        similarities, nodes = cosine_similarity_matrix(vectors), range(len(entries))
        nearest = [rank_neighbours(similarities, node)[:3] for node in nodes]
        mutual_edges = [
            (node, neighbour)
            for node in nodes
            for neighbour in nearest[node]
            if node in nearest[neighbour]
        ]
        component_ids = components(nodes, mutual_edges)
        degrees = Counter(node for node, _ in mutual_edges)
        sizes = Counter(component_ids.values())
        for node, root in component_ids.items():
            group = {"group_id": entries[root]["entry_id"], "group_size": sizes[root]}
            yield only(entries[node], "entry_id season") | {
                "links": degrees[node]
            } | group


def value_model_refit(data: Data):
    entries = get_priced_entries(data)
    features = build_design_matrix(
        entries, [row["term"] for row in data["value_model"]]
    )
    weights = np.linalg.lstsq(
        features, np.log([entry["market_value"] for entry in entries])
    )[0]
    for entry, old_value, new_value in zip(
        entries,
        predict_market_values(data, entries).tolist(),
        np.exp(features @ weights).tolist(),
    ):
        yield only(entry, "entry_id market_value") | {
            "old_value": old_value,
            "new_value": new_value,
        }


def value_model_cross_validation(data: Data):
    entries, trials = get_priced_entries(data), []
    one_hot_roles = [[get_role(entry) == role for role in ROLES] for entry in entries]
    features = np.hstack(
        [
            build_feature_matrix(entries, ["age", *metric_names(entries[0])]),
            one_hot_roles,
        ]
    )
    target = np.log([e["market_value"] for e in entries])
    seasons = np.array([e["season"] for e in entries])
    for season in set(seasons.tolist()):
        is_train = seasons != season
        x = features[:, np.ptp(features[is_train], axis=0) > 0]
        x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
        y_centred = target - target[is_train].mean()
        for penalty in (0.001, 0.01, 0.1, 1.0, 10.0):
            regularised_gram = x[is_train].T @ x[
                is_train
            ] + is_train.sum() * penalty * np.eye(x.shape[1])
            errors = (
                x
                @ np.linalg.solve(regularised_gram, x[is_train].T @ y_centred[is_train])
                - y_centred
            )[~is_train]
            split_sizes = {
                "train_entries": int(is_train.sum()),
                "test_entries": len(errors),
            }
            metrics = {
                "mae": float(abs(errors).mean()),
                "rmse": float(np.sqrt((errors**2).mean())),
            }
            trials.append(
                {"penalty": penalty, "season": season} | split_sizes | metrics
            )
    _, neg_best_penalty = min(
        (sum(t["rmse"] for t in rows), -penalty)
        for (penalty,), rows in group_rows(trials, "penalty").items()
    )
    return [
        trial | {"chosen": trial["penalty"] == -neg_best_penalty} for trial in trials
    ]
