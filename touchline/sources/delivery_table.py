"""Append-only tables with one partition per delivery, job run or streaming micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.sources.folders import Folder
from touchline.sources.stored_table import PARQUET_CODEC

SCHEMA_FILE = "_schema.json"


class DeliveryTable:
    """An append-only Parquet table with Hive-style partitions at `<path>/delivery=<name>`.

    Each partition is committed atomically by a single rename and is then immutable. Its directory is the only
    commit record: appending a delivery that already exists is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self.path = self._folder.path

    @property
    def exists(self) -> bool:
        return self._folder.exists(SCHEMA_FILE)

    def has(self, delivery_id: object) -> bool:
        return self._folder.exists(delivery_folder(delivery_id))

    def append(self, df: DataFrame, delivery_id: object | None = None) -> None:
        """Append `df`, creating the table if needed. `delivery_id` defaults to the next `run-<n>`."""
        if delivery_id is None:
            delivery_id = f"run-{len(self._folder.names()) + 1}"
        elif self.has(delivery_id):
            return
        if not self.exists:
            self._folder.write_json(SCHEMA_FILE, df.schema.toNullable().jsonValue())
        writer = (
            df.to(self._schema)
            .write.options(**PARQUET_CODEC)
            .partitionBy(*self._partition_by)
        )
        self._folder.move(
            self._folder.stage(writer.parquet), delivery_folder(delivery_id)
        )

    def read(self, schema_ddl: str | None = None) -> DataFrame:
        """Read all deliveries using `schema_ddl`, or the stored schema if none is given."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been delivered to {self.path}")
        schema = StructType.fromDDL(schema_ddl) if schema_ddl else self._schema
        return self._spark.read.schema(schema).parquet(self.path).to(schema)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._folder.read_json(SCHEMA_FILE))


def delivery_folder(delivery_id: object) -> str:
    return f"delivery={quote(str(delivery_id), safe='')}"
