"""Parallel CSV record reader that supports line breaks in quoted fields.

Spark reads a multiline CSV file in one task, because a split cannot tell whether it starts inside quotes. This
module evaluates both cases for every split, selects the correct one using a running quote parity across splits, and
reassembles multiline records. The files are scanned once; `from_csv` can then parse the records in any partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.session import materialise_as_table

SPLIT_KEY = ["uri", "split"]
LINES_PER_YEAR = 2**40
# Longer records are assumed to contain an unclosed quote, which would consume the rest of the file.
MAX_RECORD_LINES = 100_000


def read_records(
    spark: SparkSession, paths: Sequence[str], **path_cols: Column
) -> DataFrame:
    """Return each raw CSV `record`, excluding headers, with its file's `path` and `modified` time, and an `id`.

    Accepts LF and CRLF line endings and skips blank lines. `path_cols` are extra columns derived from the path,
    evaluated once per split. The id combines the `year` path column, if given, with the record's starting line
    number across that year's files. It is unique, follows file order and is deterministic on any cluster.
    """
    lines = materialise_as_table(
        spark.read.text(list(paths), lineSep="\n").select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("position"),
            _ends_inside_quotes(F.col("value")).alias("opens"),
        )
    )
    splits = broadcast_if_small(_compute_split_offsets(lines, path_cols))
    lines = lookup_join(lines, splits, SPLIT_KEY).withColumn(
        "id", F.col("position") + F.col("shift")
    )
    file_cols = ["path", "modified", "header_id", *path_cols]
    records = lines.where("NOT is_broken").select(*file_cols, "id", "line")
    if not splits.where("is_broken").isEmpty():
        records = records.unionByName(
            _merge_multiline_records(lines.where("is_broken"), file_cols)
        )
    record = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    records = (
        records.where("id != header_id")
        .withColumn("record", record)
        .drop("header_id", "line")
    )
    return records.where("trim(record) != ''")


def _ends_inside_quotes(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field.

    Only a quote at the start of a field opens it; quotes elsewhere in an unquoted field are literal text.
    """
    without_closed_fields = F.regexp_replace(line, '(?<![^,])"(?:[^"]++|"")*+"', "x")
    return line.contains('"') & without_closed_fields.rlike('(?<![^,])"')


def _compute_split_offsets(lines: DataFrame, path_cols: dict[str, Column]) -> DataFrame:
    """Compute each split's offset (`shift`) from line positions to ids.

    Also adds the file's `header_id` and `is_broken`, which flags files that contain multiline records.
    """
    splits = lines.groupBy(SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first"),
        F.bool_or("opens").alias("opens"),
    )
    # Escape "+" first: it is literal in a URI, but url_decode uses form decoding and would turn it into a space.
    splits = splits.withColumn(
        "path", F.expr("url_decode(replace(uri, '+', '%2B'))")
    ).withColumns(path_cols)
    splits = splits.withColumn(
        "base", F.zeroifnull(path_cols.get("year", F.lit(0))) * LINES_PER_YEAR
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("base").orderBy(SPLIT_KEY)
    ) - F.col("lines")
    file_window = Window.partitionBy("base", "uri")
    return splits.withColumn("first_id", F.col("base") + line_offset).select(
        *(*SPLIT_KEY, "path", *path_cols),
        (F.col("first_id") - F.col("first")).alias("shift"),
        F.min("first_id").over(file_window).alias("header_id"),
        F.bool_or("opens").over(file_window).alias("is_broken"),
    )


def _merge_multiline_records(lines: DataFrame, file_cols: list[str]) -> DataFrame:
    """Merge each record's lines into one row, keeping the id of its first line."""
    split_window = Window.partitionBy(SPLIT_KEY).orderBy("id")
    file_window = Window.partitionBy("uri").orderBy("split")
    stays_open = _ends_inside_quotes(F.concat(F.lit('"'), "line"))
    lines = _with_quote_parity(lines.withColumn("stays_open", stays_open), split_window)
    for state_col, starts_in_quotes in {"if_outside": False, "if_inside": True}.items():
        lines = lines.withColumn("is_open", _is_quote_open(starts_in_quotes))
        first_id = F.when(
            ~F.lag("is_open", default=starts_in_quotes).over(split_window), F.col("id")
        )
        state = F.struct(
            "is_open", F.max("first_id").over(split_window).alias("record_id")
        )
        lines = lines.withColumn("first_id", first_id).withColumn(state_col, state)
    lines = materialise_as_table(
        lines.select(*SPLIT_KEY, *file_cols, "id", "line", "if_outside", "if_inside")
    )

    resolved_state = F.expr("if(begins_inside, if_inside, if_outside)")
    end_states = lines.groupBy(SPLIT_KEY).agg(
        *[F.max_by(col, "id").alias(col) for col in ("if_outside", "if_inside")]
    )
    end_states = _with_quote_parity(
        end_states.selectExpr(
            "*", "if_outside.is_open AS opens", "if_inside.is_open AS stays_open"
        ),
        file_window,
    )
    prev_record_id = F.max(resolved_state["record_id"]).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_states = end_states.withColumn(
        "begins_inside", F.lag(_is_quote_open(False), default=False).over(file_window)
    )
    start_states = broadcast_if_small(
        start_states.select(
            *SPLIT_KEY, "begins_inside", prev_record_id.alias("carried")
        )
    )

    record_id = F.coalesce(resolved_state["record_id"], "carried")
    quote_error = F.raise_error(F.concat(F.lit("a quote is never closed in "), "path"))
    is_single_line = (record_id == F.col("id")) & ~resolved_state["is_open"]
    resolved_lines = lookup_join(lines, start_states, SPLIT_KEY).withColumn(
        "is_whole", is_single_line
    )
    multiline_groups = resolved_lines.where("NOT is_whole").groupBy(
        *file_cols,
        F.when(F.col("id") - record_id < MAX_RECORD_LINES, record_id)
        .otherwise(quote_error)
        .alias("first_id"),
    )
    merged_records = multiline_groups.agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(id, line))).line, '\n') AS line"
        )
    )
    return (
        resolved_lines.where("is_whole")
        .select(*file_cols, "id", "line")
        .union(merged_records)
    )


def _with_quote_parity(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the running `flips` and `anchor` columns that track quote state across lines or splits.

    Each input row records whether it ends inside quotes when it starts outside them (`opens`) or inside them
    (`stays_open`). A row therefore preserves the state, toggles it, or resets it to a fixed value. `flips` counts
    the toggles, and `anchor` is the offset that corrects their parity after the latest reset.
    """
    flips = F.count_if(F.col("opens") & ~F.col("stays_open")).over(window)
    anchor = F.expr("if(opens = stays_open, int(opens) + flips, NULL)")
    return transitions.withColumn("flips", flips).withColumn(
        "anchor", F.last(anchor, ignorenulls=True).over(window)
    )


def _is_quote_open(starts_in_quotes: bool) -> Column:
    return (
        F.coalesce("anchor", F.lit(int(starts_in_quotes))) + F.col("flips")
    ) % 2 == 1
