"""Streaming views of site logs and run summaries.

The log jobs accept either a stream of ``line_id``, ``site_id`` and ``line``, such as one from a
``LogArchive``, or a ``stream_logs`` stream over the landing folder for site log files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
)

from nightledger.functions.columns import last_filled
from nightledger.operators.dedup import keep_last
from nightledger.operators.frames import union_by_name
from nightledger.operators.ordered import BLOCK_COLUMN
from nightledger.runs.records import (
    RUN_KEY,
    STATUS_RUNNING,
    status_from_message,
    forward_fill_run_ids,
    matches,
    parse_records,
    severity,
)
from nightledger.runs.writes import latest_writes
from nightledger.sources.site_files import log_lines
from nightledger.sources.text_files import IdAllocator
from nightledger.storage.increments import IncrementalTable
from nightledger.streaming.base import StreamJob, append_batch, read_appended


def _parse_batch_records(batch: DataFrame, id_allocator: IdAllocator) -> DataFrame:
    return parse_records(
        batch if "line_id" in batch.columns else log_lines(batch, id_allocator)
    )


class RunFollower(StreamJob):
    """Tracks each run's line count, layer and status. Each site's lines must arrive in order.

    Keying state by site would cause skew, sending all of a busy site's lines to one task. Instead,
    each micro-batch is reduced to one partial aggregate per run and block, and these are merged
    in order on read. The only state a batch needs is each site's latest run id.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._last_ids = IncrementalTable(
            spark, f"{folder}/last_run_ids", _latest_run_ids
        )
        self._progress = IncrementalTable(spark, f"{folder}/runs", _merge_progress)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        initial_count = lit(1).cast("bigint")
        records_df = _parse_batch_records(batch, self.line_ids(batch_id)).select(
            *RUN_KEY,
            "line_id",
            initial_count.alias("line_count"),
            col("ts").alias("last_ts"),
            col("layer").alias("first_layer"),
            col("layer").alias("current_layer"),
            initial_count.alias("segment_count"),
            status_from_message().alias("status"),
        )
        last_ids_df = self._last_ids.increments()
        seeded_df = (
            records_df
            if last_ids_df is None
            else union_by_name(records_df, last_ids_df)
        )
        filled_df = forward_fill_run_ids(seeded_df).filter(isnotnull("line_count"))
        # Commit the run ids last, so that a replay still sees their pre-batch state.
        self._progress.add(_merge_progress(filled_df, BLOCK_COLUMN), batch_id)
        self._last_ids.add(_latest_run_ids(self._progress.newest()), batch_id)

    def runs(self) -> DataFrame:
        """Return one row per site and run seen so far."""
        return (
            self._progress.read()
            .drop("line_id", "first_layer")
            .fillna(STATUS_RUNNING, "status")
        )


def _latest_run_ids(progress: DataFrame) -> DataFrame:
    return keep_last(progress.select(*RUN_KEY, "line_id"), ["site_id"], ["line_id"])


def _merge_progress(stretches: DataFrame, *within: str) -> DataFrame:
    """Merge each run's consecutive partial aggregates, ordered by their last ``line_id``."""
    run_window = Window.partitionBy(*RUN_KEY, *within).orderBy("line_id")
    continues_segment = equal_null("first_layer", lag("current_layer").over(run_window))
    return (
        stretches.withColumn("continues", continues_segment)
        .groupBy(*RUN_KEY, *within)
        .agg(
            F.max("line_id").alias("line_id"),
            F.sum("line_count").alias("line_count"),
            max_by("last_ts", "line_id").alias("last_ts"),
            min_by("first_layer", "line_id").alias("first_layer"),
            max_by("current_layer", "line_id").alias("current_layer"),
            (F.sum("segment_count") - count_if("continues")).alias("segment_count"),
            last_filled("status", "line_id").alias("status"),
        )
        .drop(*within)
    )


class LevelCounter(StreamJob):
    """Maintains record counts by level and layer. There is no watermark, so late records count."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keep_latest_counts = partial(
            keep_last, keys=["level", "layer"], order=["line_count"]
        )
        self._counts = IncrementalTable(
            spark, f"{folder}/level_counts", keep_latest_counts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_records(stream)
            .groupBy(severity().alias("level"), "layer")
            .agg(
                count("*").alias("line_count"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Write replayed batches too: Spark only commits its state when the batch is evaluated.
        self._counts.add(batch)

    def counts(self) -> DataFrame:
        """Return the counts as of the last micro-batch."""
        return self._counts.read()


class AlertFilter(StreamJob):
    """Emits one alert per record that ``matches`` a level and text, with its own run id if any."""

    def __init__(self, spark: SparkSession, folder: str, level: str, text: str) -> None:
        super().__init__(spark, folder)
        self._condition = matches(level, text)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        matched_df = _parse_batch_records(batch, self.line_ids(batch_id)).filter(
            self._condition
        )
        alerts_df = matched_df.select("line_id", "site_id", "ts", "run_id", "msg")
        append_batch(alerts_df, f"{self.folder}/alerts", batch_id)

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return read_appended(self.spark, f"{self.folder}/alerts")


class SummaryUpsert(StreamJob):
    """Upserts each run's latest summary, handling duplicate and out-of-order writes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._summaries = IncrementalTable(spark, f"{folder}/summaries", latest_writes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._summaries.add(latest_writes(batch), batch_id)

    def summaries(self) -> DataFrame:
        """Return the latest summary for each run."""
        return self._summaries.read()
