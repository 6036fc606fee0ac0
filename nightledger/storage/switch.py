"""Replace files in plain Parquet folders with a single recoverable commit."""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from nightledger.storage import files


class FileReplacement(NamedTuple):
    """A target folder, its ``outdated`` files to remove, and an optional ``staged`` folder of new files."""

    folder: str
    outdated: Collection[str]
    staged: str | None = None


@dataclass(frozen=True)
class FileCommitter:
    """Commits staged files by recording all renames in a write-ahead journal, then applying them.

    A failure before the journal is written changes nothing; after that, ``finish`` completes the
    commit. Outdated files are moved to ``replaced/`` and retained until their owner deletes them.
    All folders must be on the same file system, and concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def staging_folder(self) -> str:
        """Return a unique path for staging new files."""
        return self._unused("staged")

    def commit(self, replacements: Iterable[FileReplacement]) -> None:
        """Record the replacements in the journal and apply them."""
        moves = [
            move for replacement in replacements for move in self._moves(*replacement)
        ]
        files.write_text(self.spark, self._journal, json.dumps(moves))
        self.finish()

    def finish(self) -> None:
        """Apply any pending moves in the journal, then clear it."""
        if journal := files.read_bytes(self.spark, self._journal):
            for source, target in json.loads(journal):
                try:
                    files.move(self.spark, source, target)
                except (FileExistsError, FileNotFoundError):
                    # Already applied by an earlier attempt.
                    continue
            files.write_text(self.spark, self._journal, "")

    def _moves(
        self, folder: str, outdated: Collection[str], staged: str | None
    ) -> Iterator[tuple[str, str]]:
        backup_path = self._unused("replaced")
        existing = self._names(folder)
        added = self._names(staged) if staged else set()
        removed = {*outdated, *(existing & added)}
        if staged and removed == existing:
            if files.exists(self.spark, folder):
                yield folder, backup_path
            yield staged, folder
        else:
            yield from (
                (f"{folder}/{name}", f"{backup_path}/{name}")
                for name in sorted(removed)
            )
            yield from (
                (f"{staged}/{name}", f"{folder}/{name}") for name in sorted(added)
            )

    def _names(self, folder: str) -> set[str]:
        return {
            name
            for name in files.list_names(self.spark, folder)
            if not name.startswith(".")
        }

    def _unused(self, subfolder: str) -> str:
        return f"{self.folder}/{subfolder}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"

    @property
    def _journal(self) -> str:
        return f"{self.folder}/journal.json"
