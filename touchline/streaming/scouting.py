"""Streaming jobs for scout requests and recorded signings. The player table is prepared once per stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.backtest import Backtest
from touchline.plans.backtest_reports import CELLS, cell_counts
from touchline.plans.recommend import Recommender
from touchline.session import run_concurrently, materialise
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.job import StreamJob

YEAR_KEY = ["transfer_year"]
RUNNING_COUNT_COLUMNS = ["signings", "without_starters", *CELLS]


def build_requests_stream(
    requests: DataFrame, recommender: Recommender, output_dir: str
) -> StreamJob:
    """Deduplicate requests, then append results to `live_recommendations` or rejection reasons to `live_unanswered`."""
    spark = requests.sparkSession
    table = DeliveryTable(spark, f"{output_dir}/live_recommendations")
    unanswered_table = DeliveryTable(spark, f"{output_dir}/live_unanswered")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: table.append(recommender.recommend(batch_df), batch_label),
            lambda: unanswered_table.append(
                recommender.unanswerable(batch_df), batch_label
            ),
        )

    return StreamJob(requests.dropDuplicates(["request_id"]), process_batch, table)


def build_backtest_stream(
    transfers: DataFrame, backtest: Backtest, output_dir: str
) -> StreamJob:
    """Maintain a confusion matrix per year in `running_confusion` by adding each micro-batch's counts to it."""
    table = KeyedTable(
        transfers.sparkSession,
        f"{output_dir}/running_confusion",
        YEAR_KEY,
        YEAR_KEY,
        buckets=1,
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        signing_counts_df = batch_df.groupBy("transfer_year").agg(
            F.count("*").alias("signings"), F.max("scraped_at").alias("last_scraped")
        )
        outcome_exprs = [
            F.expr("count_if(starter_id IS NULL) AS without_starters"),
            *cell_counts(),
        ]
        outcome_counts_df = (
            backtest.trial(batch_df)
            .results()
            .groupBy("transfer_year")
            .agg(*outcome_exprs)
        )
        table.upsert(
            materialise(_merge_counts(signing_counts_df, outcome_counts_df)),
            batch_label,
            combine=_merge_counts,
        )

    return StreamJob(transfers, process_batch, table, has_state=False)


def _merge_counts(some: DataFrame, more: DataFrame) -> DataFrame:
    combined_df = some.unionByName(more, allowMissingColumns=True)
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in RUNNING_COUNT_COLUMNS
    ]
    return combined_df.groupBy("transfer_year").agg(
        *sum_exprs, F.max("last_scraped").alias("last_scraped")
    )
