"""Fingerprints for detecting changes in data or settings."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import quoted
from touchline.operators.frames import collect_small

BITS = 128


def compute_fingerprints(df: DataFrame, group_col: Column | str) -> dict:
    """Fingerprint the rows for each value of a low-cardinality `group_col`, such as season, in a single scan.

    A fingerprint combines the sum of the row hashes with the row count, so duplicates affect it, while row order,
    column order and file layout do not.
    """
    hash_inputs = []
    for name, data_type in sorted(df.dtypes):
        # Spark's hash skips nulls, so without null flags a value moving to an adjacent null slot would go undetected.
        null_flag_template = (
            "transform({}, x -> isnull(x))"
            if data_type.startswith("array")
            else "isnull({})"
        )
        hash_inputs += [null_flag_template.format(quoted(name)), quoted(name)]
    hashed = df.select(
        group_col, F.expr(f"cast(xxhash64({', '.join(hash_inputs)}) AS decimal(28))")
    ).toDF("part", "hash")
    group_totals = collect_small(
        hashed.groupBy("part").agg(F.sum("hash"), F.count("*")),
        "the list of fingerprints",
    )
    return {
        group: _to_hex(int(hash_sum) + (row_count << 64))
        for group, hash_sum, row_count in group_totals
    }


def combine_fingerprints(fingerprints: Iterable[str]) -> str:
    """Return the fingerprint of all the underlying rows combined. Empty input gives the empty dataset's fingerprint."""
    return _to_hex(sum(int(fingerprint, 16) for fingerprint in fingerprints))


def fingerprint_settings(*settings: object) -> str:
    """Return a fingerprint of JSON-serialisable values and dataclasses."""
    return hashlib.sha256(
        json.dumps(settings, default=asdict, sort_keys=True).encode()
    ).hexdigest()[: BITS // 4]


def _to_hex(number: int) -> str:
    return f"{number % 2**BITS:0{BITS // 4}x}"


EMPTY_FINGERPRINT = combine_fingerprints([])
