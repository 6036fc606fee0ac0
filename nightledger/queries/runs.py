"""Reports on the logs and run summaries of all sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from nightledger.queries.tables import log_lines, summary_files, read_summary_writes
from nightledger.runs import records, reports, summaries, writes
from nightledger.runs.templates import message_templates
from nightledger.storage.scratch import scratch_folder

_OUTCOME = ("source_file", "status", "elapsed_seconds", "rows_valid")


def _read_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.read_entries(summary_files(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines in any of the three formats into typed records."""
    return records.parse_records(log_lines(spark, data_dir))


def log_run_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's run ID and whether it was logged explicitly.

    Older log formats and some modules omit the run ID, so it is forward-filled from the site's most
    recently logged one.
    """
    has_own_id = isnotnull("run_id").alias("has_own_id")
    run_ids_df = log_parse(spark, data_dir).select(
        "line_id", *records.RUN_KEY, has_own_id
    )
    return records.forward_fill_run_ids(run_ids_df).select(run_ids_df.columns)


def log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's time range, line count and status, joined to its stored summary.

    This is the main monitoring view. A run with no logged end message has the status
    'running'.
    """
    return reports.run_overview(
        log_lines(spark, data_dir), _read_stored_entries(spark, data_dir)
    )


def log_layer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's consecutive records from the same layer into segments.

    Segments serve as collapsible sections when viewing a long log. Returning to an earlier layer
    starts a new segment.
    """
    return reports.layer_segments(log_lines(spark, data_dir))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by log level, unparsed lines and runs for each site."""
    return reports.level_counts(log_lines(spark, data_dir))


def log_search(
    spark: SparkSession,
    data_dir: str,
    level: str = "warning",
    text: str = "Timed Out (",
) -> DataFrame:
    """Return the records at ``level`` that contain ``text``. Defaults to timeout warnings."""
    return records.search(log_lines(spark, data_dir), level, text)


def log_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed layer and the cause for each failed run.

    The failed layer is the last layer the run logged, and the cause is the last line of its
    traceback.
    """
    return reports.failure_causes(log_lines(spark, data_dir))


def log_layer_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics per site and layer."""
    return reports.layer_durations(log_lines(spark, data_dir))


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log messages by template and flag rare templates."""
    return message_templates(log_lines(spark, data_dir))


def summary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored summary files into a typed run history.

    A corrupt file yields no entries and does not fail the query.
    """
    entries_df = _read_stored_entries(spark, data_dir)
    return entries_df.select("site_id", "position", "run_id", "started_at", *_OUTCOME)


def summary_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's stored summary into one row per layer counter."""
    return summaries.layer_counters(_read_stored_entries(spark, data_dir))


def run_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming summaries into the stored entries, then write and return the result.

    A summary replaces its run's existing entry or is appended, so the upsert is idempotent.
    Each site's file, ``site_id=<number>/run_summary.json``, holds one JSON array.
    """
    entries_df = writes.upsert_entries(
        _read_stored_entries(spark, data_dir), read_summary_writes(spark, data_dir)
    )
    writes.write_entries(entries_df, output or scratch_folder(spark, "summary-files"))
    return entries_df.select("site_id", "position", "run_id", *_OUTCOME, "origin")


def run_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's logged status matches its current summary.

    A run without a summary has probably crashed, and a summary without a run suggests missing logs.
    """
    entries_df = writes.upsert_entries(
        _read_stored_entries(spark, data_dir), read_summary_writes(spark, data_dir)
    )
    return reports.reconcile_statuses(log_lines(spark, data_dir), entries_df)


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by status, median duration and quarantine rate for each day."""
    return writes.daily_health(read_summary_writes(spark, data_dir))
