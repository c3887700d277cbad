"""Tables that hold the current version of each key and apply upserts by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.frames import collect_distinct_values
from touchline.operators.joins import lookup_join
from touchline.sources.stored_table import StoredTable

SHARD_COLUMN = "shard"


class KeyedTable(StoredTable):
    """A stored table whose first partition column, `shard`, is derived from the key.

    A shard combines the key's partition column values with a hash bucket, e.g. `2023_2024.17`. The changes alone
    therefore determine which partitions to read and overwrite, leaving other seasons untouched. The first write
    fixes the bucket count, which defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str],
        buckets: int = 0,
    ):
        super().__init__(spark, path, [SHARD_COLUMN, *partition_by])
        if not self.exists:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._layout |= {"key": list(key), "buckets": buckets}
        elif self._layout.get("key") != list(key):
            raise ValueError(f"the table at {path} is not keyed by {list(key)}")

    def read(self, schema_ddl: str | None = None) -> DataFrame:
        return super().read(schema_ddl).drop(SHARD_COLUMN)

    def upsert(
        self,
        changes: DataFrame,
        label: str | None = None,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert `changes` into the table, matching keys with null-safe equality.

        If `combine` is given, the affected shards are overwritten with `combine(existing, changes)` instead.
        `changes` is read several times, so materialise it first.
        """
        if self.has(label):
            return
        shards = (
            collect_distinct_values(self._sharded(changes), SHARD_COLUMN)
            if self.exists
            else []
        )
        if shards:
            existing = (
                super()
                .read()
                .where(F.col(SHARD_COLUMN).isin(shards))
                .drop(SHARD_COLUMN)
            )
            changes = (combine or self._overlaid)(existing, changes)
        self.replace_partitions(
            self._sharded(changes).hint("rebalance", SHARD_COLUMN),
            label,
            covering=shards,
        )

    def _overlaid(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        key = self._layout["key"]
        return lookup_join(
            existing, changes.select(key).distinct(), key, "anti", nulls_match=True
        ).unionByName(changes)

    def _sharded(self, df: DataFrame) -> DataFrame:
        key = self._layout["key"]
        partition_cols = self._layout["partitionBy"]
        bucket = F.pmod(F.xxhash64(*key), F.lit(self._layout["buckets"]))
        return df.withColumn(
            SHARD_COLUMN,
            F.concat_ws(".", *[name for name in partition_cols if name in key], bucket),
        )
