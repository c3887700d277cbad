"""Jobs and reports for squad lists and recorded transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import market, transfers
from touchline.plans.club_changes import store_reconciliation
from touchline.plans.valuation import with_valuation
from touchline.queries import resolve_output_dir, price_model
from touchline.sources.csv_files import MarketFiles
from touchline.sources.deliveries import split_by_year
from touchline.sources.tables import Tables


def market_last_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the squad lists to one row per player and season, keeping the latest owning club."""
    return market.last_clubs(Tables(spark, data_dir)["market_rows"])


def market_files_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append squad lists to per-season CSV files, one batch per scrape year, and return totals for all stored rows."""
    files = MarketFiles(spark, f"{resolve_output_dir(spark, output_dir)}/market_files")
    for year, batch in split_by_year(
        Tables(spark, data_dir)["market_rows"], "scraped_at"
    ):
        files.append(batch, f"scraped-{year}")
    return market.squad_totals(files.read())


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player a single ID across seasons, clubs and name variants."""
    tables = Tables(spark, data_dir)
    clusters = market.identity_clusters(tables["market_rows"], tables.codes)
    return clusters.select("market_id", "person_id", "cluster_rows", "spellings")


def transfer_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate recorded transfers against last season's players, and report each one's eligibility and reason."""
    tables = Tables(spark, data_dir)
    validated = transfers.KnownPlayers(tables["player_seasons"], tables.codes).check(
        tables["transfers"]
    )
    return validated.select(
        "transfer_id", "namesakes", "at_seller", "elsewhere", "verdict", "eligible"
    )


def transfer_reconciliation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile transfers with club changes between seasons, and store the unrecorded moves."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return store_reconciliation(
        tables["player_seasons"], tables["transfers"], tables.codes, output_path
    )


def transfer_fee_review(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare the fees each club paid in a summer with the predicted value of its signings."""
    tables = Tables(spark, data_dir)
    scored = with_valuation(tables["player_seasons"], price_model(tables, model_path))
    return transfers.compare_fees_to_predictions(tables["transfers"], scored)


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transfer's chain of replacement signings by successive selling clubs."""
    return transfers.build_replacement_chains(Tables(spark, data_dir)["transfers"])
