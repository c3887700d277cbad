"""Fault injection helpers that simulate node loss at a chosen point in a job and inspect the files left behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from touchline.sources.folders import Folder, OutputFolder


@contextmanager
def stopped_at(table: str, holding: str = "") -> Iterator[None]:
    """Fail matching writes to `table` before they are published, and assert that the enclosed job raises.

    A write matches if its label, staged file names or target delivery path contain `holding`.
    """
    original_publish = OutputFolder.publish
    original_move = Folder.move

    def fail_if_targeted(folder: Folder, write_description: str) -> None:
        if folder.path.endswith(f"/{table}") and holding in write_description:
            raise RuntimeError("stopped by the test")

    def failing_publish(
        folder: OutputFolder, staged: str, replaced=(), label=None
    ) -> None:
        fail_if_targeted(folder, f"{label} {folder.names(staged)}")
        original_publish(folder, staged, replaced, label)

    def failing_move(folder: Folder, source: str, target: str) -> None:
        if "delivery=" in target:
            fail_if_targeted(folder, target)
        original_move(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(OutputFolder, "publish", failing_publish)
        patch.setattr(Folder, "move", failing_move)
        yield


def list_visible_files(table: Path) -> set[Path]:
    """Return the relative paths of data files visible to readers, skipping underscore-prefixed directories."""
    files = (path.relative_to(table) for path in table.rglob("part-*"))
    return {
        path for path in files if not any(part.startswith("_") for part in path.parts)
    }


def get_partition_values(files: set[Path]) -> set[str]:
    return {path.parts[0].partition("=")[2] for path in files}
