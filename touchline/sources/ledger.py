"""Partition-level lineage tracking, used to recompute or reject outputs whose sources have changed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import SparkSession

from touchline.sources.folders import VersionedJsonStore

Part = TypeVar("Part", str, int)
# Fingerprints of a partition's inputs, keyed by source name.
Sources = Mapping[str, object]


class StaleOutputError(RuntimeError):
    """A stored output is missing a partition or was built from different sources than the reader expects."""


class UnfinishedRunError(StaleOutputError):
    """A stored output is incomplete because the job that writes it was interrupted or is still running."""


class LineageLedger:
    """Tracks the source fingerprints of each output partition, such as a season or year.

    A partition's entry is invalidated before the write and recorded again afterwards, so partial output from an
    interrupted job is never treated as valid for either the old or the new sources.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._notes = VersionedJsonStore(spark, path)
        self._lock = threading.Lock()

    @property
    def entries(self) -> dict[str, Sources | None]:
        """Sources by partition: None while a write is in progress, and empty if expected but not yet started."""
        return self._notes.latest or {}

    @property
    def unfinished(self) -> list[str]:
        return sorted(
            partition for partition, sources in self.entries.items() if sources is None
        )

    def stale(self, expected: Mapping[Part, Sources]) -> list[Part]:
        """Return the partitions whose recorded sources are missing or differ from `expected`."""
        return sorted(
            partition
            for partition, sources in expected.items()
            if self.entries.get(str(partition)) != sources
        )

    def begin(
        self, partitions: Iterable[Part], expected_partitions: Iterable[Part] = ()
    ) -> None:
        """Mark `partitions` as in progress and register any others required for a complete output."""
        placeholders = {
            str(partition): {}
            for partition in expected_partitions
            if str(partition) not in self.entries
        }
        self.enter(placeholders | dict.fromkeys(map(str, partitions)))

    def enter(self, updates: Mapping[Part, Sources | None]) -> None:
        with self._lock:
            self._notes.add(
                self.entries
                | {str(partition): sources for partition, sources in updates.items()}
            )

    def refresh(
        self, expected: Mapping[Part, Sources], write_fn: Callable[[list[Part]], object]
    ) -> list[Part]:
        """Recompute any stale partitions with `write_fn` and return them."""
        if stale := self.stale(expected):
            self.begin(stale)
            write_fn(stale)
            self.enter({partition: expected[partition] for partition in stale})
        return stale

    def require(self, expected: Mapping[Part, Sources], output_name: str) -> None:
        """Raise unless every partition in `expected` is complete and matches the fingerprints given for it."""
        recorded = {
            partition: self.entries.get(str(partition), {})
            for partition in sorted(expected)
        }
        if unfinished := [
            partition for partition, sources in recorded.items() if sources is None
        ]:
            raise UnfinishedRunError(
                f"{output_name} of {unfinished} are unfinished; run the job again first"
            )
        if missing := [
            partition for partition, sources in recorded.items() if not sources
        ]:
            raise StaleOutputError(
                f"{output_name} lack {missing}; run the job for those first"
            )
        for partition, sources in recorded.items():
            if changed := [
                name
                for name, fingerprint in expected[partition].items()
                if sources.get(name) != fingerprint
            ]:
                raise StaleOutputError(
                    f"{output_name} of {partition} were made with other {' and '.join(changed)}; run the job again"
                )
