"""Jobs for scout requests: the squad catalogue, player lookup, similarity search and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.scores import ScoreWeights
from touchline.plans import catalogue, recommend
from touchline.plans.explanations import explain
from touchline.plans.features import FeatureSpace
from touchline.plans.linear_prices import train_and_store
from touchline.plans.recommend import Recommender, SimilarPlayers, in_requested_seasons
from touchline.plans.valuation import build_price_list
from touchline.queries import resolve_output_dir, player_index, price_model
from touchline.session import run_concurrently
from touchline.sources.tables import Tables


def squad_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the selection lists: each season's sorted clubs, with their players and regular starters."""
    return catalogue.squad_lists(Tables(spark, data_dir)["player_seasons"])


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and look up the requested player."""
    tables = Tables(spark, data_dir)
    return catalogue.check_requests(tables["scout_requests"], tables["player_seasons"])


def fuzzy_player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested player by fuzzy matching misspelt player and club names."""
    tables = Tables(spark, data_dir)
    return catalogue.guess_subjects(tables["scout_requests"], tables["player_seasons"])


def similar_players_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar players in the same season for every request."""
    tables = Tables(spark, data_dir)
    return recommend.most_similar(
        tables["scout_requests"], tables.searchable_players, player_index(tables)
    )


def role_specific_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar players in the requested player's role, using separate metrics for goalkeepers."""
    tables = Tables(spark, data_dir)
    return recommend.most_similar_in_role(
        tables["scout_requests"], tables["player_seasons"], tables.layout
    )


def recommend_players_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    similarity_weight: float = ScoreWeights.similarity,
    valuation_weight: float = ScoreWeights.valuation,
    default_k: int = catalogue.DEFAULT_K,
) -> DataFrame:
    """Recommend replacements for every request, ranked by a weighted score of similarity and valuation."""
    tables = Tables(spark, data_dir)
    requests = tables["scout_requests"]
    weights = ScoreWeights(similarity_weight, valuation_weight)
    entries, model = run_concurrently(
        spark,
        lambda: in_requested_seasons(tables.searchable_players, requests),
        lambda: price_model(tables, model_path),
    )
    recommender = Recommender(entries, model, weights, default_k, player_index(tables))
    return recommend.store_recommendations(
        requests, recommender, resolve_output_dir(spark, output_dir)
    )


def recommendation_explanations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Explain each recommendation: the contribution of each statistics kind and the players' largest differences."""
    tables = Tables(spark, data_dir)
    entries = in_requested_seasons(tables["player_seasons"], tables["scout_requests"])
    feature_space = FeatureSpace(entries)
    search_results = SimilarPlayers(entries, feature_space).search(
        tables["scout_requests"]
    )
    ranked = recommend.ranked_by_success(
        *search_results, build_price_list(entries, price_model(tables, model_path))
    )
    recommendations = ranked.select("request_id", "place", "entry_id", "subject_id")
    return explain(recommendations, entries, feature_space, tables.layout).drop(
        "subject_id"
    )


def recommend_with_trained_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a price model on all seasons, save it, and use it to generate recommendations for every request."""
    tables = Tables(spark, data_dir)
    model = train_and_store(
        tables["player_seasons"], resolve_output_dir(spark, output_dir)
    )
    return (
        Recommender(tables.searchable_players, model)
        .recommend(tables["scout_requests"])
        .drop("requested_at")
    )
