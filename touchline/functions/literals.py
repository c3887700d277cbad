"""Helpers for embedding small Python values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single expression for a nested value, which the optimiser constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[str, object], key: Column | str, value_type: str
) -> Column:
    """Return `mapping[key]`, or null if the key is null or missing."""
    return F.try_element_at(
        nested_literal(dict(mapping), f"map<string,{value_type}>"), key
    )


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
