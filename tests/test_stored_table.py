from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.stopping import stopped_at, list_visible_files
from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.folders import Folder
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.ledger import LineageLedger
from touchline.sources.stored_table import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "season string, n int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", ["season"])


def content(spark, table) -> list:
    """Reopen the table and return its sorted rows, asserting that a plain Parquet read matches."""
    table_rows = sorted(
        map(tuple, StoredTable(spark, table.path).read().drop("shard").collect())
    )
    parquet_df = (
        spark.read.schema("season string, n int")
        .parquet(table.path)
        .select("season", "n")
    )
    assert sorted(map(tuple, parquet_df.collect())) == table_rows
    return table_rows


def test_writes_are_idempotent_per_label(spark, table, rows):
    for label, row in (
        ("first", ("007", 1)),
        ("first", ("007", 2)),
        ("second/half", ("008", 3)),
    ):
        table.replace_partitions(rows(row), label)
    assert content(spark, table) == [("007", 1), ("008", 3)]


def test_overwrite_preserves_other_partitions_and_can_clear_a_partition(
    spark, table, rows
):
    table.replace_partitions(rows(("a", 1), ("b/=c", 2), ("d [1]", 3)))
    table.replace_partitions(rows(("a", 4)), covering=["b/=c"])
    assert content(spark, table) == [("a", 4), ("d [1]", 3)]
    table.replace(rows())
    assert content(spark, table) == [] and table.read().columns == ["season", "n"]


def test_table_reopened_by_path_preserves_partitioning(spark, table, rows):
    table.replace_partitions(rows(("a", 1), ("b", 2)))
    reopened = StoredTable(spark, table.path)
    reopened.replace(reopened.read())
    reopened.replace_partitions(rows(("a", 3)))
    assert content(spark, table) == [("a", 3), ("b", 2)]


def test_uncommitted_files_are_not_visible(spark, table, rows):
    table.replace_partitions(rows(("a", 1)))
    with stopped_at("table"):
        table.replace_partitions(rows(("a", 2)))
    assert content(spark, table) == [("a", 1)]


@pytest.mark.parametrize("renames", range(1, 6))
def test_next_job_recovers_from_failure_between_renames(spark, table, rows, renames):
    table.replace_partitions(rows(("a", 1), ("b", 1)))
    original_move = Folder.move
    remaining_moves = iter(range(renames))

    def failing_move(folder: Folder, source: str, target: str) -> None:
        if next(remaining_moves, None) is None:
            raise RuntimeError("stopped by the test")
        original_move(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "move", failing_move)
        table.replace_partitions(rows(("a", 2), ("b", 2)), "second")
    assert content(spark, table) == [("a", 2), ("b", 2)] and table.has("second")


def test_schema_mismatch_is_rejected(spark, table, rows):
    table.replace_partitions(rows(("a", 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.replace_partitions(rows(("a", 2)).withColumnRenamed("n", "m"))
    assert content(spark, table) == [("a", 1)]


def test_concurrent_create_does_not_overwrite_existing_table(spark, table, rows):
    concurrent_writer = StoredTable(spark, table.path, ["season"])
    table.replace_partitions(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace_partitions(rows(("a", 2)))
    assert content(spark, table) == [("a", 1)]


@pytest.mark.parametrize("adding_up", [False, True])
def test_upserts_leave_one_row_per_key(spark, rows, tmp_path, adding_up):
    def merge_by_sum(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("season")
            .agg(F.expr("int(sum(n)) AS n"))
        )

    table = KeyedTable(spark, tmp_path, ["season"], ["season"])
    table.upsert(rows(("a %/+", 10), ("b", 7)), "first")
    for n, total in ((1, 11), (2, 13), (2, 13), (3, 16)):
        table.upsert(
            rows(("a %/+", n)), f"change {n}", merge_by_sum if adding_up else None
        )
        assert content(spark, table) == [("a %/+", total if adding_up else n), ("b", 7)]


def test_upsert_rewrites_only_affected_files_and_commit_marker_size_is_constant(
    spark, rows, tmp_path
):
    all_rows = [(season, n) for season in "ab" for n in range(100)]
    KeyedTable(spark, tmp_path, ["season", "n"], ["season"], buckets=5).upsert(
        rows(*all_rows)
    )
    table = KeyedTable(spark, tmp_path, ["season", "n"], ["season"])
    for n in range(0, 40, 10):
        files_before = list_visible_files(tmp_path)
        table.upsert(rows(("a", n)), f"batch-{n:02d}")
        assert (
            len(files_before) == 10
            and len(files_before - list_visible_files(tmp_path)) == 1
        )
    assert content(spark, table) == all_rows
    assert (
        len({path.stat().st_size for path in (tmp_path / "_published").glob("batch-*")})
        == 1
    )


def test_upsert_supports_null_keys_and_partition_changes(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["n"], ["season"])
    for updates in [], [("a", 1), ("a", 2), ("a", None)], [], [("b", 1), ("c", None)]:
        table.upsert(rows(*updates))
    assert (
        content(spark, table)
        == sorted(table.read().collect())
        == [("a", 2), ("b", 1), ("c", None)]
    )
    with pytest.raises(ValueError, match="not keyed by"):
        KeyedTable(spark, tmp_path, ["season"], ["season"])


def test_reading_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_append_is_atomic_and_idempotent(spark, rows, tmp_path):
    table = DeliveryTable(spark, tmp_path, ["season"])
    table.append(rows(), "empty")
    assert table.read().collect() == []
    with pytest.raises(Exception, match="stopped by the test"):
        table.append(
            rows(("a", 1)).union(
                rows(("b", 2)).where("raise_error('stopped by the test') IS NULL")
            ),
            "1/2",
        )
    for n in (1, 2):
        table.append(rows(("007", n)), "1/2")
    assert DeliveryTable(spark, tmp_path).read().collect() == [("007", 1)]
    assert spark.read.parquet(str(tmp_path)).select("delivery", "n").collect() == [
        ("1/2", 1)
    ]


def test_unlabelled_appends_are_numbered_and_preserve_existing_files(
    spark, rows, tmp_path
):
    DeliveryTable(spark, tmp_path, ["season"]).append(rows(("a", 1)))
    files_before = list_visible_files(tmp_path)
    DeliveryTable(spark, tmp_path, ["season"]).append(rows(("a", 2)))
    assert files_before < list_visible_files(tmp_path)
    assert sorted(
        spark.read.parquet(str(tmp_path)).select("delivery", "n").collect()
    ) == [("run-1", 1), ("run-2", 2)]


def test_interrupted_partitions_stay_unfinished_when_others_are_refreshed(
    spark, tmp_path
):
    old_lineage, new_lineage = (
        {partition: {"rows": version} for partition in (1, 2, 3)}
        for version in ("old", "new")
    )
    ledger = LineageLedger(spark, tmp_path)
    assert (
        ledger.refresh(old_lineage, list) == [1, 2, 3]
        and ledger.refresh(old_lineage, list) == []
    )
    ledger.begin(new_lineage)
    ledger.enter({2: new_lineage[2]})
    assert LineageLedger(spark, tmp_path).stale(new_lineage) == [1, 3] and ledger.stale(
        old_lineage
    ) == [1, 2, 3]
    assert ledger.refresh({2: old_lineage[2], 3: old_lineage[3]}, list) == [2, 3]
    assert LineageLedger(spark, tmp_path).unfinished == ["1"]
