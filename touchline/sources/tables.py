"""Input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.delivery_table import DeliveryTable
from touchline.sources.folders import Folder
from touchline.sources.kind_tables import KindTables
from touchline.sources.lookups import CodeLists, RateRule, StatLayout
from touchline.sources.stored_table import StoredTable

_SEASON_PAGES_SCHEMA = "page_id bigint, url string, season string, comp string, fetched_at timestamp, html string"

# `player_seasons` is omitted because its metric columns are inferred from the stored files.
SCHEMAS = {
    "stat_rows": (
        "stat_id bigint, season string, kind string, rk string, player string, nation string, pos string, "
        "squad string, comp string, age string, born string, cells array<string>, loaded_at timestamp"
    ),
    "market_rows": (
        "market_id bigint, season string, comp string, squad string, shirt string, player string, "
        "pos string, age int, born int, nation string, market_value bigint, last_club boolean, "
        "scraped_at timestamp"
    ),
    "transfers": (
        "transfer_id bigint, transfer_year int, squad_in string, player_in string, nation_in string, "
        "pos_in string, market_value bigint, squad_out string, fee bigint, scraped_at timestamp"
    ),
    "scout_requests": (
        "request_id bigint, season string, squad string, player string, top_k int, requested_at timestamp"
    ),
    "league_pages": _SEASON_PAGES_SCHEMA,
    "club_pages": _SEASON_PAGES_SCHEMA,
    "transfer_pages": (
        "page_id bigint, url string, transfer_year int, comp string, fetched_at timestamp, html string"
    ),
    "nation_texts": "text_id bigint, nation string",
    "stat_columns": "kind string, cell_no int, metric string, raw_header string",
    "rate_rules": (
        "metric string, added array<string>, subtracted array<string>, divisor array<string>, factor int"
    ),
    "code_maps": "map_name string, raw_text string, mapped_text string",
    "value_model": "term string, weight double",
}


class Inputs:
    """A data directory with per-table path overrides that point to the outputs of upstream jobs.

    Every job accepts one as its `data_dir`, e.g. `Inputs("data", player_seasons="out/players")`. In addition to
    table names, valid keys are `features` (precomputed vectors that searches use instead of building them) and
    `index` (a persisted `PlayerIndex` used to serve requests).
    """

    def __init__(self, data_dir: str | Inputs, **paths: str | None):
        if unknown := paths.keys() - {*SCHEMAS, "player_seasons", "features", "index"}:
            raise ValueError(f"no job reads the tables {sorted(unknown)}")
        inherited = data_dir.paths if isinstance(data_dir, Inputs) else {}
        self.folder = (
            data_dir.folder
            if isinstance(data_dir, Inputs)
            else str(data_dir).rstrip("/")
        )
        self.paths = inherited | {
            name: str(path).rstrip("/") for name, path in paths.items() if path
        }

    def __repr__(self) -> str:
        return f"Inputs({self.folder!r}, **{dict(sorted(self.paths.items()))})"


class Tables:
    """Input table reader: `tables["transfers"]` for batch reads, `tables.stream("transfers")` for streaming."""

    def __init__(self, spark: SparkSession, data_dir: str | Inputs):
        self.spark, self.inputs = spark, Inputs(data_dir)

    def path(self, name: str) -> str:
        return self.inputs.paths.get(name, f"{self.inputs.folder}/{name}.parquet")

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists("")

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.inputs.paths:
            for table_cls in (StoredTable, DeliveryTable):
                if (table := table_cls(self.spark, self.path(name))).exists:
                    return _require_non_null_ids(
                        table.read(SCHEMAS.get(name)), table.path
                    )
            if (
                name == "stat_rows"
                and (
                    kind_tables := KindTables(self.spark, self.path(name), self.layout)
                ).exist
            ):
                return kind_tables.read().to(StructType.fromDDL(SCHEMAS[name]))
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream. The braces make the path a glob, so it can match a single file."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(
            self.inputs.paths.get(name, f"{self.inputs.folder}/{{{name}.parquet}}")
        )

    @cached_property
    def searchable_players(self) -> DataFrame:
        """The `player_seasons` table, joined with precomputed `features` if that input is configured."""
        if "features" not in self.inputs.paths:
            return self["player_seasons"]
        join_keys = ["entry_id", "season"]
        features_df = (
            self["features"].select(*join_keys, "features").dropDuplicates(join_keys)
        )
        missing_features_error = F.raise_error(
            F.concat(F.lit("no features are stored for entry "), "entry_id")
        )
        joined_df = self["player_seasons"].join(features_df, join_keys, "left")
        return joined_df.withColumn(
            "features", F.coalesce("features", missing_features_error)
        )

    @cached_property
    def layout(self) -> StatLayout:
        return StatLayout.of(self["stat_columns"])

    @cached_property
    def codes(self) -> CodeLists:
        return CodeLists.of(self["code_maps"])

    @cached_property
    def rate_rules(self) -> list[RateRule]:
        return RateRule.all_of(self["rate_rules"])


def _require_non_null_ids(df: DataFrame, path: str) -> DataFrame:
    """Make a null `market_id` or `transfer_id` raise an error when the column is evaluated.

    Crawled rows have a null ID when their page ID is too large to derive a row ID from.
    """
    null_id_error = F.raise_error(
        F.lit(f"rows at {path} have no id; their pages need ids below nine trillion")
    )
    id_columns = {"market_id", "transfer_id"} & set(df.columns)
    return df.withColumns(
        {name: F.coalesce(name, null_id_error) for name in id_columns}
    )
