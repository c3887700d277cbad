"""Output tables with staged, idempotent writes, so failed or retried jobs leave no partial or duplicate data."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.frames import collect_small, collect_distinct_values
from touchline.sources.folders import VersionedJsonStore, OutputFolder

NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
PARQUET_CODEC = {"compression": "zstd"}


class StoredTable:
    """A partitioned Parquet table, readable with either `read()` or `spark.read.parquet(path)`.

    Writes accept an optional `label` as an idempotency key, such as a delivery or batch name; repeating a label is
    a no-op. The first write fixes the partition columns, so an existing table can be opened by its path alone.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._lock = threading.Lock()
        self.path = self._folder.path
        self._notes = VersionedJsonStore(spark, f"{self.path}/_schema")
        self._layout = (
            self._notes.latest["layout"]
            if self.exists
            else {"partitionBy": list(partition_by)}
        )

    @property
    def exists(self) -> bool:
        return self._notes.latest is not None

    def has(self, label: str | None) -> bool:
        return label is not None and self._folder.has(label)

    def read(self, schema_ddl: str | None = None) -> DataFrame:
        """Read the table using `schema_ddl`, or the stored schema if none is given."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromDDL(schema_ddl) if schema_ddl else self._schema
        return self._spark.read.schema(schema).parquet(self.path).to(schema)

    def read_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read only the top-level partitions whose values occur in `rows`."""
        partition_col = self._layout["partitionBy"][0]
        return self.read().where(
            F.col(partition_col).isin(collect_distinct_values(rows, partition_col))
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(rows, label, replaced=lambda staged_names: self._folder.names())

    def replace_partitions(
        self, rows: DataFrame, label: str | None = None, covering: Iterable = ()
    ) -> None:
        """Overwrite the top-level partitions whose values occur in `rows` or `covering`."""

        def get_partitions_to_replace(staged_names: list[str]) -> list[str]:
            values = {*map(str, covering), *map(partition_value, staged_names)}
            return [
                name for name in self._folder.names() if partition_value(name) in values
            ]

        self._write(self._fitted(rows), label, replaced=get_partitions_to_replace)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._notes.latest["schema"])

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Reorder columns to match the table schema. Raises ValueError if column names or types differ."""
        if not self.exists:
            return rows
        expected, actual = (
            {field.simpleString() for field in schema}
            for schema in (self._schema, rows.schema)
        )
        if expected != actual:
            raise ValueError(
                f"the rows do not fit the table at {self.path}: {sorted(expected ^ actual)}"
            )
        return rows.to(self._schema)

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        replaced: Callable[[list[str]], list[str]],
    ) -> None:
        """Stage and publish `rows`. `replaced` takes the staged entry names and returns the entries to replace."""
        if self.has(label):
            return
        writer = (
            self._arranged(rows)
            .write.format("parquet")
            .options(**NO_SUCCESS_FILE_OPTIONS, **PARQUET_CODEC)
        )
        staging_dir = self._folder.stage(
            partial(self._save, writer.partitionBy(*self._layout["partitionBy"]))
        )
        metadata = {
            "layout": self._layout,
            "schema": rows.schema.toNullable().jsonValue(),
        }
        with self._lock:
            if metadata != self._notes.latest:
                self._notes.add(metadata)
            self._folder.publish(
                staging_dir, replaced(self._folder.names(staging_dir)), label
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.save(path)


def partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.partition("=")[2])
