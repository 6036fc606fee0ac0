"""Incrementally read growing, rotating log files from many sites in parallel.

Spark's file sources identify a file by path and read it once, so they handle neither appends nor
renames. Here a task identifies each of a site's files by its fingerprint from the previous read
and resumes at the saved offset. A site's *cursor* stores the fingerprints, offset and line count.
Sites whose logs are unchanged since their cursor was saved are skipped without opening a file.
"""

import hashlib
import json
import os
import re
import sys
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.functions.text import WHITE_SPACE
from nightledger.storage import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINDINGS = pa.schema(
    [
        ("site_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("kind", pa.string()),
    ]
)

_MARK_BYTES = 4096
_READ_BYTES = 8 << 20
_ATTEMPTS = 5
_BATCH_ROWS = 10_000

# File mtimes are coarse. An mtime must be this old to guarantee that the next write changes it.
_SETTLING_NS = 2_000_000_000


class _LogChunk(NamedTuple):
    """Output values of one kind for one site; ``line_count`` is the number of preceding lines."""

    site_id: int
    line_count: int
    kind: str
    texts: list[str | None]


class _FileFingerprint(NamedTuple):
    """Identifies a file by its size, a digest of its first and last bytes, and its mtime."""

    size: int
    digest: str
    changed_at: int


class _OpenFile(NamedTuple):
    stream: pa.NativeFile
    size: int
    changed_at: int

    def digest_at(self, size: int) -> str:
        """Compute the digest that the file had when it was ``size`` bytes long."""
        length = min(size, _MARK_BYTES)
        head_and_tail = self.stream.read_at(length, 0) + self.stream.read_at(
            length, size - length
        )
        return hashlib.blake2b(head_and_tail, digest_size=12).hexdigest()

    def mark(self) -> _FileFingerprint:
        return _FileFingerprint(self.size, self.digest_at(self.size), self.changed_at)

    def continues(self, previous: _FileFingerprint) -> bool:
        return (
            self.size >= previous.size
            and self.digest_at(previous.size) == previous.digest
        )


def list_subfolders(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's entries as ``subfolder``. Runs in a task, so the driver never holds them."""
    list_names = partial(_list_subfolders_task, uri=files.arrow_uri(spark, folder))
    return spark.range(1, numPartitions=1).mapInArrow(list_names, "subfolder string")


def read_new_lines(sites: DataFrame, folder: str, name: str) -> DataFrame:
    """Read the log called ``name`` in each site's ``subfolder``, resuming from its ``cursor``.

    Returns ``site_id``, ``line_no``, ``line`` and ``kind``. A 'line' row is a complete, non-blank
    line, numbered from 1 per site. A 'cursor' row holds the site's new cursor in ``line``. A 'gap'
    row means that the last file read no longer exists, so unread lines may have been lost.
    """
    read = partial(
        _read_partition, uri=files.arrow_uri(sites.sparkSession, folder), name=name
    )
    site_cursors = sites.select("site_id", "subfolder", "cursor")
    return site_cursors.mapInArrow(read, from_arrow_schema(_FINDINGS))


def _list_subfolders_task(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for _ in batches:
        if isinstance(file_system, LocalFileSystem) and os.path.isdir(root):
            # Avoid Arrow's stat call for each entry.
            names = os.listdir(root)
        else:
            entries = file_system.get_file_info(
                FileSelector(root, allow_not_found=True)
            )
            names = (entry.base_name for entry in entries)
        for name_batch in batched(filter(str.isprintable, names), _BATCH_ROWS):
            yield pa.record_batch({"subfolder": list(name_batch)})


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str, name: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows from multiple sites into each batch, since most sites produce only a few."""
    site_ids, line_numbers, texts, kinds = columns = [], [], [], []
    buffered_chars = 0
    for chunk in _read_sites(batches, uri, name):
        size = len(chunk.texts)
        site_ids += [chunk.site_id] * size
        line_numbers += range(chunk.line_count + 1, chunk.line_count + 1 + size)
        texts += chunk.texts
        kinds += [chunk.kind] * size
        buffered_chars += sum(map(len, filter(None, chunk.texts)))
        if len(texts) >= _BATCH_ROWS or buffered_chars >= _READ_BYTES:
            yield pa.record_batch(list(columns), _FINDINGS)
            site_ids, line_numbers, texts, kinds = columns = [], [], [], []
            buffered_chars = 0
    yield pa.record_batch(list(columns), _FINDINGS)


def _read_sites(
    batches: Iterator[pa.RecordBatch], uri: str, name: str
) -> Iterator[_LogChunk]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for site_id, subfolder, cursor in zip(*batch.to_pydict().values()):
            folder = f"{root}/{subfolder}".rstrip("/")
            if cursor and _is_unchanged(file_system, f"{folder}/{name}", cursor):
                yield _LogChunk(site_id, 0, "cursor", [cursor])
                continue
            mtime_cutoff = time.time_ns() - _SETTLING_NS
            with ExitStack() as streams:
                chain = _open_chain(file_system, folder, name, streams)
                yield from _read_site(site_id, chain, cursor, mtime_cutoff)


def _is_unchanged(file_system: FileSystem, active_path: str, cursor: str) -> bool:
    """Check that a log matches its cursor. Appends change the active file; rotations change .1."""
    fingerprints, _, _, *is_mtime_reliable = json.loads(cursor)
    if not any(is_mtime_reliable):
        return False
    newest = file_system.get_file_info([f"{active_path}.1", active_path])
    stats = [(file.size, file.mtime_ns) for file in newest if file.is_file]
    return newest[-1].is_file and stats == [
        (size, mtime) for size, _, mtime in fingerprints[-2:]
    ]


def _read_site(
    site_id: int, chain: list[_OpenFile], cursor: str | None, mtime_cutoff: int
) -> Iterator[_LogChunk]:
    def make_chunk(kind: str, texts: list[str | None]) -> _LogChunk:
        return _LogChunk(site_id, line_count, kind, texts)

    saved_fingerprints, offset, line_count, *_ = (
        json.loads(cursor) if cursor else ([], 0, 0)
    )
    if not chain:
        # Keep the cursor, since the site's folder may be only temporarily unavailable.
        yield make_chunk("cursor", [cursor])
        return
    fingerprints = [_FileFingerprint(*fp) for fp in saved_fingerprints]
    resume_index = _find_resume_index(chain, fingerprints) if fingerprints else 0
    if resume_index is None:
        yield make_chunk("gap", [None])
        processed = [
            (i, file.size)
            for i, file in enumerate(chain)
            if file.mark() in fingerprints
        ]
        resume_index, offset = max(processed, default=(0, 0))
    for file in chain[resume_index:]:
        start = offset if file is chain[resume_index] else 0
        for offset, lines in _read_complete_lines(
            file, start, is_newest=file is chain[-1]
        ):
            non_blank = [line for line in lines if line.strip(WHITE_SPACE)]
            yield make_chunk("line", non_blank)
            line_count += len(non_blank)
    fingerprints = [file.mark() for file in chain]
    is_mtime_reliable = all(
        fp.changed_at and fp.changed_at < mtime_cutoff for fp in fingerprints
    )
    yield make_chunk(
        "cursor", [json.dumps([fingerprints, offset, line_count, is_mtime_reliable])]
    )


def _find_resume_index(
    chain: list[_OpenFile], fingerprints: list[_FileFingerprint]
) -> int | None:
    """Return the current index of the previous read's newest file, or None if it is gone.

    A match must start with the same content and be preceded only by files that preceded it then.
    Ties between files with identical content are broken by mtime, which renaming preserves.
    """
    *older, last = fingerprints
    candidates = []
    for index, file in enumerate(chain):
        preceding = [earlier.mark() for earlier in chain[:index]]
        all_known = Counter(fp[:2] for fp in preceding) <= Counter(
            fp[:2] for fp in older
        )
        if all_known and file.continues(last):
            is_same_file = file.size > last.size or file.changed_at == last.changed_at
            candidates.append(
                (is_same_file and Counter(preceding) <= Counter(older), index)
            )
    return max(candidates)[1] if candidates else None


def _read_complete_lines(
    file: _OpenFile, start: int, is_newest: bool
) -> Iterator[tuple[int, list[str]]]:
    """Yield (end offset, lines). The newest file may still grow, so omit its partial last line."""
    yield start, []
    remainder = b""
    for offset in range(start, file.size, _READ_BYTES):
        end = min(offset + _READ_BYTES, file.size)
        lines, _, remainder = (
            remainder + file.stream.read_at(end - offset, offset)
        ).rpartition(b"\n")
        text = lines.decode(errors="replace") + "\n"
        yield end - len(remainder), text.replace("\r\n", "\n").split("\n")
    if not is_newest:
        yield file.size, [remainder.decode(errors="replace")]


def _open_chain(
    file_system: FileSystem, folder: str, name: str, streams: ExitStack
) -> list[_OpenFile]:
    """Open a log's files, oldest first, retrying if the log rotates concurrently."""
    for _ in range(_ATTEMPTS):
        listed = _list_rotation_chain(file_system, folder, name)
        try:
            opened = [
                streams.enter_context(file_system.open_input_file(f.path))
                for f in listed
            ]
        except FileNotFoundError:
            continue
        if _backup_file_stats(listed, name) == _backup_file_stats(
            _list_rotation_chain(file_system, folder, name), name
        ):
            return [
                _OpenFile(stream, f.size, f.mtime_ns)
                for stream, f in zip(opened, listed)
            ]
    raise OSError(f"{folder}/{name} rotates too fast to be read")


def _list_rotation_chain(
    file_system: FileSystem, folder: str, name: str
) -> list[FileInfo]:
    pattern = re.compile(rf"{re.escape(name)}(?:\.([0-9]+))?")
    entries = file_system.get_file_info(FileSelector(folder, allow_not_found=True))
    matches = ((pattern.fullmatch(entry.base_name), entry) for entry in entries)
    by_rotation = {int(match[1] or 0): entry for match, entry in matches if match}
    return [by_rotation[rotation] for rotation in sorted(by_rotation, reverse=True)]


def _backup_file_stats(chain: list[FileInfo], name: str) -> list[tuple]:
    return [
        (file.path, file.size, file.mtime_ns)
        for file in chain
        if file.base_name != name
    ]
