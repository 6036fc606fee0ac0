"""Run tracking: writes a JSON summary entry and log files for every run.

Both use the formats that ``nightledger.runs`` analyses.
"""

import json
import logging
import secrets
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession

from nightledger.plans.workspace import Workspace
from nightledger.runs.records import RUN_ID_PLACEHOLDER, FIELD_SEPARATOR, GENERAL_LAYER
from nightledger.runs.summaries import STARTED
from nightledger.storage import files
from nightledger.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

_run_id = ContextVar("run_id", default=RUN_ID_PLACEHOLDER)
_current_layer = ContextVar("layer", default=GENERAL_LAYER)


class RunFormatter(logging.Formatter):
    """Applies the current log format: UTC time, level, run id, layer, module, function, message."""

    def format(self, record: logging.LogRecord) -> str:
        timestamp = datetime.fromtimestamp(record.created, UTC)
        context = [f"{record.levelname:7}", _run_id.get(), f"{_current_layer.get():7}"]
        message = [record.name, record.funcName, super().format(record)]
        return FIELD_SEPARATOR.join(
            [f"{timestamp:%Y-%m-%d %H:%M:%S}", *context, *message]
        )


@dataclass
class RunSummary:
    """A run's entry in the summary file. ``layers`` holds the counters of each finished layer."""

    run_id: str
    timestamp: str
    source_file: str | None
    layers: dict[str, dict[str, int]] = field(default_factory=dict)
    status: str = STARTED
    elapsed_seconds: float | None = None


class Run:
    """An in-progress pipeline run.

    The summary and logs are flushed at the start of each layer, so the run can be monitored while
    active and is recorded even if the process crashes.
    """

    def __init__(
        self, spark: SparkSession, workspace: Workspace, source: str | None
    ) -> None:
        started_at = datetime.now(UTC)
        run_id = secrets.token_hex(4)
        self.summary = RunSummary(
            run_id, started_at.isoformat(timespec="microseconds"), source
        )
        self.log_lines = _RunLogHandler(run_id)
        self._spark = spark
        self._summary_file = workspace.summary_file
        self._log_files = (
            f"{workspace.run_logs}/{started_at:%Y%m%dT%H%M%S%f}-{run_id}-{part:02d}.log"
            for part in count()
        )
        self._began = time.monotonic()

    def layer(self, name: str, step: Callable[[], dict[str, int]]) -> None:
        """Run a step in the layer's logging context and record the counters it returns."""
        with _set_context_var(_current_layer, name), scratch_scope():
            log.info("Starting the %s layer", name)
            self.store()
            self.summary.layers[name] = step()

    def end(self, status: str) -> None:
        """Record the elapsed time, and the final status unless one is already set."""
        self.summary.elapsed_seconds = round(time.monotonic() - self._began, 2)
        if self.summary.status == STARTED:
            self.summary.status = status

    def store(self) -> None:
        """Upsert the summary and flush buffered log lines to a new file."""
        upsert_summary(self._spark, self._summary_file, self.summary)
        files.write_text(self._spark, next(self._log_files), self.log_lines.take())


@contextmanager
def recorded_run(
    spark: SparkSession, workspace: Workspace, source: str | None
) -> Iterator[Run]:
    """Assign a run id to the enclosed block and save its summary and logs, even on failure."""
    run = Run(spark, workspace, source)
    with _set_context_var(_run_id, run.summary.run_id), _attach_log_handler(
        run.log_lines
    ):
        log.info("Run begins")
        try:
            yield run
        except BaseException:
            run.end("failed")
            log.exception("Pipeline failed after %.1fs", run.summary.elapsed_seconds)
            raise
        else:
            run.end("success")
            if run.summary.status == "success":
                log.info("Pipeline complete in %.1fs", run.summary.elapsed_seconds)
        finally:
            run.store()


def load_summaries(spark: SparkSession, path: str) -> list[dict]:
    """Load summaries from a JSON array or single object; a missing or corrupt file yields none."""
    try:
        content = json.loads(files.read_bytes(spark, path) or b"")
    except ValueError:
        return []
    items = content if isinstance(content, list) else [content]
    return [item for item in items if isinstance(item, dict)]


def upsert_summary(spark: SparkSession, path: str, summary: RunSummary) -> None:
    """Replace the first entry with the same run id, or append the summary if there is no match."""
    entries = load_summaries(spark, path)
    index = [*(entry.get("run_id") for entry in entries), summary.run_id].index(
        summary.run_id
    )
    entries[index : index + 1] = [asdict(summary)]
    files.write_text(spark, path, json.dumps(entries, indent=2))


class _RunLogHandler(logging.Handler):
    """Buffers the library's log records for one run, ignoring those from concurrent runs."""

    def __init__(self, run_id: str) -> None:
        super().__init__()
        self.setFormatter(RunFormatter())
        self._run_id = run_id
        self._lines: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        if _run_id.get() == self._run_id:
            self._lines.append(f"{self.format(record)}\n")

    def take(self) -> str:
        """Return the buffered log lines and clear the buffer."""
        lines, self._lines = self._lines, []
        return "".join(lines)


@contextmanager
def _set_context_var(variable: ContextVar[str], value: str) -> Iterator[None]:
    token = variable.set(value)
    try:
        yield
    finally:
        variable.reset(token)


@contextmanager
def _attach_log_handler(handler: logging.Handler) -> Iterator[None]:
    """Temporarily attach a handler to the package logger, enabling INFO unless a level is set."""
    package_logger = logging.getLogger(__name__.partition(".")[0])
    if package_logger.level == logging.NOTSET and not package_logger.isEnabledFor(
        logging.INFO
    ):
        package_logger.setLevel(logging.INFO)
    package_logger.addHandler(handler)
    try:
        yield
    finally:
        package_logger.removeHandler(handler)
