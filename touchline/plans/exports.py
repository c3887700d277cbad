"""Export the player table and backtest results as CSV, with control totals to verify the output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import metric_names, fill_missing_sql
from touchline.functions.literals import nested_literal, quoted
from touchline.sources.csv_files import CsvExport

RESULT_COLUMNS = (
    *(
        "squad_in",
        "player_in",
        "nation_in",
        "pos_in",
        "market_value",
        "squad_out",
        "fee",
    ),
    *("player_out", "pos_out", "relevant", "pred_relevant", "pred_success"),
)


@dataclass(frozen=True)
class Export:
    """A CSV export of the selected `columns`, with one `<prefix>_<value>.csv` output per value of `split_by`."""

    rows: DataFrame
    prefix: str
    split_by: str
    columns: tuple[str, ...]

    @classmethod
    def of_players(cls, entries: DataFrame) -> Export:
        columns = (
            "player",
            "age",
            "born",
            *metric_names(entries),
            "pos",
            "nation",
            "comp",
            "squad",
            "market_value",
        )
        return cls(entries, "players", "season", columns)

    @classmethod
    def of_results(cls, results: DataFrame) -> Export:
        return cls(results, "results", "transfer_year", RESULT_COLUMNS)

    def write(self, output_dir: str) -> DataFrame:
        """Overwrite the affected outputs, then read all outputs back and return per-column control totals."""
        dtypes = dict(self.rows.dtypes)
        csv_export = CsvExport(self.rows.sparkSession, output_dir, self.prefix)
        csv_export.write(
            self.rows.select(
                self.split_by,
                *[_format_as_string(name, dtypes[name]) for name in self.columns],
            )
        )
        return _compute_control_totals(
            csv_export.read(self.columns),
            [{"name": name, "type": dtypes[name]} for name in self.columns],
        )


def _format_as_string(name: str, data_type: str) -> Column:
    """Format a column for CSV: numbers unrounded, missing values empty, and booleans as `True` or `False`."""
    text = F.expr(
        fill_missing_sql(name, "NULL") if data_type == "double" else quoted(name)
    ).cast("string")
    return (F.initcap(text) if data_type == "boolean" else text).alias(name)


def _compute_control_totals(records: DataFrame, columns: list[dict]) -> DataFrame:
    """Compute the record count, blank count, total and numeric minimum per file and column.

    The total sums string lengths or absolute numeric values, or counts true values for booleans.
    """
    column_spec = nested_literal(columns, "array<struct<name string, type string>>")[
        F.col("place")
    ]
    field = F.nullif("field", F.lit(""))
    numeric_value = F.when(
        ~column_spec["type"].isin("string", "boolean"), field.cast("double")
    )
    flag_or_length = F.when(
        column_spec["type"] == "boolean", (field == "True").cast("int")
    ).otherwise(F.length(field))
    fields = F.array(*[quoted(spec["name"]) for spec in columns])
    return (
        records.select("file_name", F.posexplode(fields).alias("place", "field"))
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("records"),
            F.count_if(field.isNull()).alias("blanks"),
            F.zeroifnull(F.sum(F.coalesce(F.abs(numeric_value), flag_or_length))).alias(
                "total"
            ),
            F.min(numeric_value).alias("lowest"),
        )
        .withColumns(
            {"column_no": F.col("place") + 1, "column_name": column_spec["name"]}
        )
        .select(
            "file_name",
            "column_no",
            "column_name",
            "records",
            "blanks",
            "total",
            "lowest",
        )
    )
