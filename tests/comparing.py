"""Helpers for comparing results regardless of row order and running reference SQL queries."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def run_duckdb_query(sql: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns and rows, ignoring order; floats may differ by `tolerance`."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {sorted(actual_row.keys() ^ expected_row.keys())}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) = {mismatches} in {str(expected_row)[:400]}"


def _sort_key(row: dict) -> tuple:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    non_float_key = [repr(value) for value in values if not _contains_float(value)]
    return non_float_key, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
