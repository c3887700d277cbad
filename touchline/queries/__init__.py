"""Entry points for all jobs and reports. Each takes a Spark session and a data directory.

All accept `touchline.sources.tables.Inputs` in place of the directory, to override input tables with upstream
job outputs. Jobs that write data also take an `output_dir`. Pass the same one again to rerun or resume a job;
if it is omitted, each call writes to a new directory under `spark.checkpoint.dir`. Jobs that predict player
values take a `model_path`, which defaults to the `value_model` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.backtest import ScoringRules
from touchline.plans.price_models import StoredModel, load_price_model
from touchline.session import new_scratch_dir
from touchline.sources.tables import Tables


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch directory if none is given."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark, "output")
    )


def price_model(tables: Tables, model_path: str | None) -> StoredModel:
    """Load the price model from `model_path`, defaulting to the `value_model` table."""
    return load_price_model(tables.spark, str(model_path or tables.path("value_model")))
