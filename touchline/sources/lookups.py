"""Small lookup tables that configure the jobs: file layouts, code lists and rate rules.

These tables do not grow with the data. Each is collected once, with a size check, and converted to
column expressions, so applying them requires no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import map_lookup
from touchline.operators.frames import collect_small


@dataclass(frozen=True)
class StatLayout:
    """Maps each kind of statistics file to its metric names, in cell order."""

    metrics_of: dict[str, list[str]]

    @classmethod
    def of(cls, stat_columns: DataFrame) -> StatLayout:
        metrics_by_kind: dict[str, list[str]] = {}
        rows = collect_small(
            stat_columns.select("kind", "cell_no", "metric"), "stat_columns"
        )
        for kind, _, metric in sorted(rows):
            metrics_by_kind.setdefault(kind, []).append(metric)
        return cls(metrics_by_kind)

    @property
    def kinds(self) -> list[str]:
        return sorted(self.metrics_of)

    def metrics(self, kinds: list[str] | None = None) -> list[str]:
        """Return the distinct metrics for the given kinds (all kinds by default)."""
        selected_kinds = self.kinds if kinds is None else kinds
        return list(
            dict.fromkeys(
                metric for kind in selected_kinds for metric in self.metrics_of[kind]
            )
        )

    @property
    def widest(self) -> int:
        return max(map(len, self.metrics_of.values()))

    def width(self) -> Column:
        """Return the expected cell count for each row's `kind`, or null for an unknown kind."""
        return map_lookup(
            {kind: len(metrics) for kind, metrics in self.metrics_of.items()},
            "kind",
            "int",
        )

    def cell(self, kind: str, metric: str) -> Column:
        """Return a metric's raw string value from the `cells` array of the given kind."""
        return F.get("cells", self.metrics_of[kind].index(metric))


@dataclass(frozen=True)
class CodeLists:
    """Named mappings from site-specific spellings to canonical values."""

    lists: dict[str, dict[str, str]]

    @classmethod
    def of(cls, code_maps: DataFrame) -> CodeLists:
        mappings: dict[str, dict[str, str]] = {}
        for row in collect_small(code_maps, "code_maps"):
            mappings.setdefault(row["map_name"], {})[row["raw_text"]] = row[
                "mapped_text"
            ]
        return cls(mappings)

    def __getitem__(self, name: str) -> dict[str, str]:
        return self.lists.get(name, {})

    def listed(self, name: str, text: Column | str) -> Column:
        """Look up `text` in the named mapping, returning null if there is no match."""
        return map_lookup(self[name], text, "string")

    def mapped(self, name: str, text: Column | str) -> Column:
        """Look up `text` in the named mapping, falling back to the original value."""
        return F.coalesce(self.listed(name, text), text)

    def folded(self, text: Column | str) -> Column:
        """Transliterate `text` to ASCII for matching names across sites, preserving case and spaces."""
        ascii_map = self["ascii"]
        single_char_map = {
            char: replacement
            for char, replacement in ascii_map.items()
            if len(replacement) == 1
        }
        removed_chars = [
            char for char, replacement in ascii_map.items() if not replacement
        ]
        text = F.translate(
            text,
            "".join([*single_char_map, *removed_chars]),
            "".join(single_char_map.values()),
        )
        for char, replacement in ascii_map.items():
            if len(replacement) > 1:
                text = F.replace(text, F.lit(char), F.lit(replacement))
        return text


@dataclass(frozen=True)
class RateRule:
    """Defines a rate metric computed from season totals: (added - subtracted) / divisor * factor."""

    metric: str
    added: list[str]
    subtracted: list[str]
    divisor: list[str]
    factor: int

    @classmethod
    def all_of(cls, rate_rules: DataFrame) -> list[RateRule]:
        return [cls(**row.asDict()) for row in collect_small(rate_rules, "rate_rules")]
