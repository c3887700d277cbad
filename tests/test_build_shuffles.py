"""A build should shuffle stat row cells only once and never shuffle player totals."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import shuffles
from tests.comparing import assert_same_rows
from touchline.operators import joins
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.stored_table import StoredTable


@pytest.mark.parametrize(
    ("words", "most_shuffled"),
    [(1024, 200), (1, 1500)],
    ids=["fine sieve", "coarse sieve"],
)
def test_sparse_lookup_join_avoids_shuffling_most_rows(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(3000).selectExpr("id", "string(nullif(id % 500, 1)) AS key")
    lookup_df = df.where("id < 25").toDF("found", "key")
    joined_df = joins.sparse_lookup_join(df, lookup_df, ["key"])
    assert_same_rows(
        joined_df, joins.lookup_join(df, lookup_df, ["key"], nulls_match=True)
    )
    assert (
        150 <= shuffles.count_shuffled_rows_with_column(joined_df, "id") < most_shuffled
    )


def test_delivery_and_stored_tables_use_zstd_compression(spark, tmp_path):
    df = spark.range(100, numPartitions=1)
    DeliveryTable(spark, f"{tmp_path}/delivered").append(df)
    StoredTable(spark, f"{tmp_path}/rebuilt").replace(df)
    codecs = [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 2
