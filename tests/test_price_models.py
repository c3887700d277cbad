from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from touchline.plans.price_models import ModelLoadError, load_price_model
from touchline.plans.valuation import LinearPriceModel, with_log_error, with_valuation
from touchline.sources.tables import SCHEMAS, Tables


def test_model_rejects_table_with_missing_features(spark, rough):
    with pytest.raises(ValueError, match="nutmegs"):
        with_valuation(
            Tables(spark, rough.folder)["player_seasons"],
            LinearPriceModel({"gls": 1.0, "nutmegs": 1.0}),
        )


@pytest.fixture(scope="module")
def many_leagues(spark):
    """Return synthetic players from 600 leagues, with market values determined mostly by league."""
    return spark.range(24_000, numPartitions=4).selectExpr(
        *(
            "id AS entry_id",
            "if(id < 18000, 'earlier', 'latest') AS season",
            "'MF' AS pos",
            "25 AS age",
        ),
        *("'league ' || id % 600 AS comp", "double(pmod(hash(id), 20)) AS gls"),
        "bigint(exp(12 + 0.02 * gls + pmod(hash(id % 600), 400) / 100 + pmod(hash(-id), 100) / 100)) AS market_value",
    )


def write_model_weights(spark, path, weights) -> str:
    spark.createDataFrame(list(weights), SCHEMAS["value_model"]).write.parquet(
        str(path)
    )
    return str(path)


@pytest.mark.parametrize(
    ("intercept", "unlisted"), [(True, 30), (True, 0), (False, 30)]
)
def test_refit_with_5000_leagues_finds_least_squares_solution(
    spark, tmp_path, monkeypatch, intercept, unlisted
):
    """Refit on synthetic players whose goals correlate with league and whose `level` depends only on league."""
    rng, num_leagues = np.random.default_rng(2), 5000
    league_ids = rng.integers(num_leagues + unlisted, size=30_000)
    level = rng.normal(size=num_leagues + unlisted)[league_ids]
    goals = 3 * level + rng.normal(size=len(league_ids))
    players_pdf = pd.DataFrame(
        {"comp": league_ids.astype(str), "gls": goals, "level": level, "season": "only"}
    )
    players_pdf["pos"] = rng.choice(["GK", "DFC"], len(league_ids))
    players_pdf["market_value"] = np.exp(
        14 + level + 0.3 * goals + rng.normal(size=len(league_ids))
    ).astype(np.int64)
    players_pdf.loc[league_ids == num_leagues, "comp"] = None
    shared_terms = ["gls", "level", "role=GK", *["intercept"] * intercept]
    weights = [
        (term, 1.0)
        for term in (
            *shared_terms,
            *(f"comp={league_id}" for league_id in range(num_leagues)),
        )
    ]
    entries_df = spark.createDataFrame(players_pdf)
    model_path = write_model_weights(spark, tmp_path / "old", weights)

    collected, df_class = [], type(entries_df)
    for method_name in ("collect", "toArrow"):
        method = getattr(df_class, method_name)
        monkeypatch.setattr(
            df_class,
            method_name,
            lambda df, method=method: collected.append(method(df)) or collected[-1],
        )
    model = load_price_model(spark, model_path).refit(entries_df, tmp_path / "new")
    monkeypatch.undo()
    assert max(map(len, collected)) < 300 and model.leagues.count() == num_leagues

    # A fit is a least-squares solution if and only if its residuals are orthogonal to every term.
    scored_pdf = with_log_error(entries_df, model).toPandas()
    design_matrix = scored_pdf.assign(
        intercept=1, **{"role=GK": scored_pdf.pos == "GK"}
    )[shared_terms].astype(float)
    league_residuals = scored_pdf.groupby("comp").error.sum()
    assert np.abs(scored_pdf.error @ design_matrix).max() < 1e-5
    assert (
        league_residuals[league_residuals.index.astype(int) < num_leagues].abs().max()
        < 1e-8
    )


def test_load_price_model_rejects_non_model_table(spark, rough):
    with pytest.raises(ModelLoadError, match="needs a term"):
        load_price_model(spark, f"{rough.folder}/player_seasons.parquet")
