"""Streaming queries that replay the stored tables in batches, restarting the job between them."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets.sleep import (
    DERIVED_COLUMNS,
    PERSON_ID_COLUMN,
    RISK_COLUMN,
    RISK_PROFILE,
    SLEEP,
)
from nightledger.plans.dataset import INGESTED_AT
from nightledger.queries.tables import (
    read_csv_lines,
    log_lines,
    read_responses,
    read_summary_writes,
)
from nightledger.runs.records import RUN_KEY
from nightledger.runs.writes import gold_rows
from nightledger.sources.deliveries import ROW_SEQ
from nightledger.storage.scratch import scratch_folder
from nightledger.streaming.layers import (
    BronzeIngest,
    StreamingProfile,
    SilverUpsert,
    ValidationRouter,
)
from nightledger.streaming.replay import replay_files, replay_in_order, replay_shuffled
from nightledger.streaming.runs import (
    AlertFilter,
    LevelCounter,
    RunFollower,
    SummaryUpsert,
)


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and return per-file ingestion metrics."""
    job = BronzeIngest(
        spark, output or scratch_folder(spark, "stream"), SLEEP, multiline=False
    )
    replay_files(job, read_csv_lines(spark, data_dir))
    return job.file_report().withColumnRenamed("key_count", "person_count")


def stream_validate_route(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming rows by validation result and return daily data quality metrics.

    Rows are not deduplicated, so a bad delivery is visible immediately, before silver is built.
    """
    job = ValidationRouter(spark, output or scratch_folder(spark, "stream"), SLEEP)
    replay_shuffled(job, read_responses(spark, data_dir), ROW_SEQ)
    return job.daily_quality()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert out-of-order rows into silver and return its current record for each person.

    The result matches ``silver_build``: a late-arriving row never overwrites a newer one.
    """
    job = SilverUpsert(spark, output or scratch_folder(spark, "stream"), SLEEP)
    replay_shuffled(job, read_responses(spark, data_dir), ROW_SEQ)
    return job.store.silver().select(
        PERSON_ID_COLUMN, ROW_SEQ, INGESTED_AT, RISK_COLUMN, *DERIVED_COLUMNS
    )


def stream_risk_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the risk profiles as new responses supersede older ones and return the result."""
    output_dir = output or scratch_folder(spark, "stream")
    job = StreamingProfile(spark, output_dir, SLEEP, RISK_PROFILE, "gold_risk_profiles")
    replay_shuffled(job, read_responses(spark, data_dir), ROW_SEQ)
    return job.published()


def log_follow_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tail the logs and return each run's line count, current layer and status."""
    job = RunFollower(spark, output or scratch_folder(spark, "stream"))
    replay_in_order(job, log_lines(spark, data_dir), "line_id")
    return job.runs()


def stream_log_level_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming log records by level and layer, and return the final counts."""
    job = LevelCounter(spark, output or scratch_folder(spark, "stream"))
    replay_shuffled(job, log_lines(spark, data_dir), "line_id")
    return job.counts()


def stream_log_alerts(
    spark: SparkSession,
    data_dir: str,
    level: str = "error",
    text: str = "FAILED",
    output: str | None = None,
) -> DataFrame:
    """Emit one alert per matching log record. By default, match errors that report a failure."""
    job = AlertFilter(spark, output or scratch_folder(spark, "stream"), level, text)
    replay_shuffled(job, log_lines(spark, data_dir), "line_id")
    return job.alerts()


def stream_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert run summaries, handling duplicate and late writes, and return the latest metrics."""
    job = SummaryUpsert(spark, output or scratch_folder(spark, "stream"))
    replay_shuffled(job, read_summary_writes(spark, data_dir), "write_id")
    return job.summaries().select(
        *RUN_KEY,
        *(
            "write_id",
            "started_at",
            "status",
            "elapsed_seconds",
            "layers.silver.rows_quarantined",
        ),
        gold_rows().alias("gold_rows"),
    )
