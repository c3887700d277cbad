"""CSV ingestion jobs. For these jobs, `data_dir` is the directory that contains the CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.stat_loading import ingest_stat_files
from touchline.plans.transfers import aggregate_buyer_totals, ingest_transfer_files
from touchline.queries import resolve_output_dir
from touchline.sources.tables import Tables


def load_stat_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Load `<season>/<season>_<kind>.csv` and reconcile line counts. `layout_dir` contains `stat_columns`."""
    layout = Tables(spark, layout_dir or data_dir).layout
    return ingest_stat_files(
        spark, data_dir, layout, resolve_output_dir(spark, output_dir)
    )


def load_transfer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `transfers_<year>.csv` into a table partitioned by year, and return yearly totals per buying club."""
    return aggregate_buyer_totals(
        ingest_transfer_files(spark, data_dir, resolve_output_dir(spark, output_dir))
    )
