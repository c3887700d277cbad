"""File operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, relative_path: str) -> bool:
        return self._file_system.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List a subdirectory's sorted entry names, skipping those hidden from Spark. Empty if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._at(relative_path))
            if self.exists(relative_path)
            else []
        )
        return sorted(
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def read_json(self, relative_path: str):
        stream = self._file_system.open(self._at(relative_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, relative_path: str, value: object) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        stream = self._file_system.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def stage(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with the full path of a new hidden staging directory and return its relative path."""
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_dir}")
        return staging_dir

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. Raises FileExistsError if the target already exists."""
        destination = self._at(target)
        if self._file_system.exists(destination):
            raise FileExistsError(f"{self.path}/{target} was written by another job")
        if not self._file_system.exists(parent := destination.getParent()):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._at(source), destination):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def _at(self, relative_path: str):
        return self._to_path(f"{self.path}/{relative_path}")


class OutputFolder(Folder):
    """An output directory that replaces whole entries, like Spark's partition overwrite, without deleting data.

    Replaced entries are archived under `_replaced`. A pending marker exists while a commit's renames are in
    progress; if the job is interrupted, the next job to open the directory completes the commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        for write_id in self.names("_pending"):
            self._finish(write_id, **self.read_json(f"_pending/{write_id}"))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been published."""
        return self.exists(f"_published/{quote(label, safe='')}")

    def publish(
        self, staging_dir: str, replaced: Iterable[str] = (), label: str | None = None
    ) -> None:
        """Commit a staged write: archive the `replaced` entries and move the staged ones into place."""
        write_id = staging_dir.removeprefix("_staged/")
        marker = {"replaced": list(replaced), "label": label or write_id}
        self.write_json(f"_pending/{write_id}", marker)
        self._finish(write_id, **marker)

    def _finish(self, write_id: str, replaced: list[str], label: str) -> None:
        for name in set(replaced) - set(self.names(f"_replaced/{write_id}")):
            self.move(name, f"_replaced/{write_id}/{name}")
        for name in self.names(f"_staged/{write_id}"):
            self.move(f"_staged/{write_id}/{name}", name)
        self.move(f"_pending/{write_id}", f"_published/{quote(label, safe='')}")


class VersionedJsonStore:
    """A small JSON value stored as one numbered file per version. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        version_files = self._folder.names()
        self._number = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        self.latest = (
            self._folder.read_json(version_files[-1]) if version_files else None
        )

    def add(self, value: dict) -> None:
        """Write a new version. Fails if another job has written one since this store was opened."""
        self._folder.write_json(f"{self._number + 1:010d}.json", value)
        self._number, self.latest = self._number + 1, value
