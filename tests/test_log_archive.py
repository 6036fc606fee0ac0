"""Test log archiving across appends and rotations, using synthetic log lines."""

import logging
import os
from logging.handlers import RotatingFileHandler
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from nightledger.runs.reports import logged_runs
from nightledger.sources import rotating_logs
from nightledger.storage import files
from nightledger.streaming.archive import LogArchive
from nightledger.streaming.runs import RunFollower
from tests.compare import assert_same_rows
from tests.rows import log, record


class RotatingLogSimulator:
    """Simulate a rotating log with three backups, advancing its mtime on every write."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(parents=True)
        self.file = folder / "job.log"
        self.cursor = None
        self.clock = 0

    def write(self, text: str | bytes) -> None:
        with self.file.open("ab") as stream:
            stream.write(text.encode() if isinstance(text, str) else text)
        self.clock += 1
        os.utime(self.file, (self.clock, self.clock))

    def rotate(self) -> None:
        RotatingFileHandler(self.file, backupCount=3, delay=True).doRollover()

    def look(self) -> list[dict]:
        """Poll the log as a Spark task would, returning new records and advancing the cursor."""
        site = pa.record_batch(
            {"site_id": [1], "subfolder": [""], "cursor": [self.cursor]}
        )
        batches = rotating_logs._read_partition(
            iter([site]), self.file.parent.as_uri(), self.file.name
        )
        *rows, cursor_row = pa.Table.from_batches(batches).to_pylist()
        self.cursor = cursor_row["line"]
        return rows


@pytest.mark.parametrize(
    "texts", [["same"], ["é😀 ", " b", "\x1c", "", " \u2003", "long " * 2000]]
)
def test_lines_are_read_exactly_once_across_appends_and_rotations(
    tmp_path, monkeypatch, texts
):
    monkeypatch.setattr(rotating_logs, "_READ_BYTES", 999)
    rng, site, rows, rotations = (
        Random(1),
        RotatingLogSimulator(tmp_path / "site"),
        [],
        0,
    )
    lines = rng.choices(texts, k=1500)
    for line in lines:
        data = f"{line}\n".encode()
        split_offset = rng.randrange(len(data))
        for chunk in filter(None, (data[:split_offset], data[split_offset:])):
            site.write(chunk)
            if rotations == 3 or rng.random() < 0.2:
                rows, rotations = rows + site.look(), 0
        if rng.random() < 0.4:
            site.rotate()
            rotations += 1
    expected = enumerate((line for line in lines if line.strip(" \u2003")), start=1)
    assert [(row["line_no"], row["line"]) for row in rows + site.look()] == list(
        expected
    )


def test_streaming_from_archive_matches_batch_report(spark, tmp_path):
    active_site, idle_site = (
        RotatingLogSimulator(tmp_path / "logs" / f"site_id={i}") for i in (1, 2)
    )
    lines = [
        record(run="a"),
        record(run=""),
        record("Pipeline complete", run=""),
        record(run="b"),
    ]
    lines += [record(run="b"), record("Pipeline failed", run=""), record(run="c")]

    def restart_streams() -> tuple[LogArchive, RunFollower]:
        archive = LogArchive(spark, str(tmp_path / "archive"), str(tmp_path / "logs"))
        archive.follow().awaitTermination()
        tracker = RunFollower(spark, str(tmp_path / "follower"))
        tracker.start(archive.stream()).awaitTermination()
        return archive, tracker

    idle_site.write(f"{lines[0]}\n")
    active_site.write(f"{lines[0]}\n{lines[1][:9]}")
    restart_streams()
    for text in (f"{lines[1][9:]}\n{lines[2]}\n", f"{lines[3]}\n"):
        active_site.write(text)
        active_site.rotate()
    restart_streams()
    active_site.write("\n".join(lines[4:]) + "\nunfinished")
    archive, tracker = restart_streams()

    full_log_df = log(spark, lines, lines[:1])
    assert_same_rows(archive.lines().select(full_log_df.columns), full_log_df)
    columns = ["site_id", "run_id", "line_count", "status"]
    assert_same_rows(
        tracker.runs().select(columns), logged_runs(full_log_df).select(columns)
    )


def test_interrupted_poll_loses_no_lines_and_late_poll_warns(spark, tmp_path, caplog):
    site = RotatingLogSimulator(tmp_path / "logs")
    real_move = files.move
    archive = LogArchive(spark, str(tmp_path / "archive"), str(tmp_path / "logs"))

    def fail_on_publish(spark, source, target):
        if "look-" in target:
            raise OSError("made-up crash")
        real_move(spark, source, target)

    site.write("first\n")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(files, "move", fail_on_publish)
        archive.process(None, 0)
    assert archive.lines().isEmpty()
    archive.process(None, 0)

    for i in range(5):
        site.rotate()
        site.write(f"{i}\n")
    with caplog.at_level(logging.WARNING):
        archive.process(None, 1)
    assert "lines may be lost" in caplog.text
    assert_same_rows(
        archive.lines().drop("site_id"), list(enumerate(["first", *"1234"], start=1))
    )


def test_idle_site_is_skipped_until_its_log_changes(tmp_path, monkeypatch):
    site = RotatingLogSimulator(tmp_path / "site")
    calls = []
    real_open_chain = rotating_logs._open_chain

    def open_chain_spy(*args):
        calls.append(args)
        return real_open_chain(*args)

    monkeypatch.setattr(rotating_logs, "_open_chain", open_chain_spy)
    site.write("one\n")
    assert [len(site.look()) for _ in range(4)] == [1, 0, 0, 0]
    assert len(calls) == 1
    site.rotate()
    site.write("two\n")
    assert [(row["line_no"], row["line"]) for row in site.look()] == [(2, "two")]


def test_rotations_are_detected_when_mtime_is_unchanged(tmp_path):
    site, rows = RotatingLogSimulator(tmp_path / "site"), []
    mtime = site.file.parent.stat().st_mtime + 60
    for line in "abcd":
        site.rotate()
        site.write(f"{line}\n")
        os.utime(site.file, (mtime, mtime))
        rows += site.look()
    assert [row["line"] for row in rows] == list("abcd")


def test_lines_from_multiple_sites_share_one_record_batch(tmp_path):
    for site_id in range(50):
        RotatingLogSimulator(tmp_path / str(site_id)).write(f"line of {site_id}\n")
    subfolders = [str(site_id) for site_id in range(50)]
    sites = pa.record_batch(
        {"site_id": range(50), "subfolder": subfolders, "cursor": [None] * 50}
    )
    [batch] = rotating_logs._read_partition(iter([sites]), tmp_path.as_uri(), "job.log")
    lines = [
        (row["site_id"], row["line"])
        for row in batch.to_pylist()
        if row["kind"] == "line"
    ]
    assert lines == [(site_id, f"line of {site_id}") for site_id in range(50)]
