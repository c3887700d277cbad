"""Statistics stored as one table per file kind, partitioned by season, with a column for each metric."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.literals import quoted
from touchline.operators.frames import union_by_name
from touchline.session import run_concurrently
from touchline.sources.lookups import StatLayout
from touchline.sources.stored_table import StoredTable


class KindTables:
    """Reads and writes the tables at `<base_path>/<kind>` as rows with a `kind` and a `cells` array."""

    def __init__(self, spark: SparkSession, base_path: str, layout: StatLayout):
        self._spark, self._layout = spark, layout
        self.tables = {
            kind: StoredTable(spark, f"{base_path}/{kind}", ["season"])
            for kind in layout.kinds
        }

    @property
    def exist(self) -> bool:
        return all(table.exists for table in self.tables.values())

    def replace_seasons(self, stats: DataFrame, seasons: Iterable[str]) -> None:
        """Overwrite the given season partitions in every table, including kinds with no rows in `stats`.

        `stats` should be materialised and partitioned by kind, so that each write scans only its own partition.
        """
        run_concurrently(
            self._spark,
            *[partial(self._replace, kind, stats, seasons) for kind in self.tables],
        )

    def read(self) -> DataFrame:
        return union_by_name(
            run_concurrently(
                self._spark, *[partial(self._read, kind) for kind in self.tables]
            )
        )

    def _replace(self, kind: str, stats: DataFrame, seasons: Iterable[str]) -> None:
        base_cols = [
            quoted(name) for name in stats.columns if name not in ("kind", "cells")
        ]
        metric_exprs = [
            f"get(cells, {i}) AS {quoted(name)}"
            for i, name in enumerate(self._layout.metrics_of[kind])
        ]
        wide_stats = stats.where(F.col("kind") == kind).selectExpr(
            *base_cols, *metric_exprs
        )
        self.tables[kind].replace_partitions(wide_stats, covering=seasons)

    def _read(self, kind: str) -> DataFrame:
        metric_cols = ", ".join(map(quoted, self._layout.metrics_of[kind]))
        stats = (
            self.tables[kind]
            .read()
            .selectExpr(f"* EXCEPT ({metric_cols})", f"array({metric_cols}) AS cells")
        )
        return stats.withColumn("kind", F.lit(kind))
