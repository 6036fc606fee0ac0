"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    row_number,
    when,
)

from nightledger.functions.times import utc_day
from nightledger.operators.buckets import (
    SMALL_ROW_GROUPS,
    cluster_by_bucket,
    prune_by_bucket,
    with_bucket,
)
from nightledger.operators.dedup import keep_last, latest_first_window
from nightledger.operators.frames import union_with_origin, union_by_name
from nightledger.operators.groups import GroupProfile, add_value_counts
from nightledger.operators.joins import null_safe_semi_join
from nightledger.operators.validation import (
    QUARANTINE_FLAG,
    flag_rows,
    mark_valid,
    get_quarantined_rows,
    get_valid_rows,
)
from nightledger.plans.concurrency import run_concurrently
from nightledger.plans.dataset import BATCH_ID, INGESTED_AT, Dataset
from nightledger.plans.job import LayeredJob
from nightledger.plans.workspace import Workspace
from nightledger.sources.csv_lines import CsvLines
from nightledger.sources.deliveries import SOURCE_FILE, csv_delivery, csv_file_lines
from nightledger.storage.increments import IncrementalTable
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import read_csv, write_csv
from nightledger.streaming.base import (
    StreamJob,
    append_batch,
    batch_folder,
    read_appended,
)


class LayerStream(StreamJob):
    """A streaming job for one dataset that uses its folder as the workspace root."""

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset) -> None:
        super().__init__(spark, folder)
        self.dataset = dataset
        self.workspace = Workspace.under(folder)
        self.layers = LayeredJob(spark, dataset, self.workspace)

    def _append(self, outputs: dict[str, DataFrame], batch_id: int) -> None:
        write_tasks = {
            folder: partial(append_batch, df, folder, batch_id)
            for folder, df in outputs.items()
        }
        run_concurrently(self.spark, write_tasks)


class BronzeIngest(LayerStream):
    """Ingests each CSV file from ``stream_text`` into bronze once, matching ``CsvFolder``."""

    def __init__(
        self, spark: SparkSession, folder: str, dataset: Dataset, multiline: bool = True
    ) -> None:
        super().__init__(spark, folder, dataset)
        self._multiline = multiline

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines_df = csv_file_lines(batch, self._multiline, self.line_ids(batch_id))
        delivery = csv_delivery(
            CsvLines(lines_df, self.dataset.schema, taken=self.dataset.derived)
        )
        self.layers.deliveries.load(delivery, part=batch_folder(batch_id))

    def file_report(self) -> DataFrame:
        """Count written rows, rejected lines, distinct keys and distinct batch ids per file."""
        keys = self.dataset.keys
        bronze_df = read_appended(self.spark, self.workspace.bronze)
        rejected_df = read_appended(self.spark, self.workspace.rejects)
        loaded_df = bronze_df.select(
            col(SOURCE_FILE).alias("source_file"), BATCH_ID, *keys
        )
        return (
            union_by_name(loaded_df, rejected_df.select("source_file", "problem"))
            .groupBy("source_file")
            .agg(
                count(BATCH_ID).alias("rows_written"),
                count("problem").alias("rows_rejected"),
                count_distinct(*keys).alias("key_count"),
                count_distinct(BATCH_ID).alias("batch_count"),
            )
        )


class ValidationRouter(LayerStream):
    """Routes bronze rows to the accepted or quarantined output as they arrive."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flag_rows(stream, self.dataset.rules)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        outputs = {
            f"{self.folder}/accepted": get_valid_rows(batch),
            f"{self.folder}/quarantined": get_quarantined_rows(batch),
        }
        self._append(outputs, batch_id)

    def accepted(self) -> DataFrame:
        """Return all rows that have passed validation."""
        return read_appended(self.spark, f"{self.folder}/accepted")

    def quarantined(self) -> DataFrame:
        """Return all rows that have failed validation, with their failure reasons."""
        return read_appended(self.spark, f"{self.folder}/quarantined")

    def daily_quality(self) -> DataFrame:
        """Count each output's rows by UTC ingestion day. Late rows count on their original day."""
        routed_df = self.quarantined().unionByName(mark_valid(self.accepted()))
        return routed_df.groupBy(utc_day(INGESTED_AT).alias("ingest_day")).agg(
            count_if(~col(QUARANTINE_FLAG)).alias("accepted_rows"),
            count_if(QUARANTINE_FLAG).alias("flagged_rows"),
            (count_if(QUARANTINE_FLAG) / count("*")).alias("flagged_ratio"),
        )


class SilverUpsert(LayerStream):
    """Upserts bronze rows into silver and quarantine, regardless of arrival order.

    ``store`` is up to date after every micro-batch. Pending rows are compacted into its base
    folders once they reach ``fold_share`` of all rows, which bounds write amplification, and on
    every ``catch_up``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        fold_share: float = 0.1,
    ) -> None:
        super().__init__(spark, folder, dataset)
        self.store = self.layers.store
        self._fold_share = fold_share

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.exists():
            self.store.create()
        # Write the initial load directly, as it would trigger compaction immediately anyway.
        if self._fold_share <= 1 and self.store.is_blank():
            self.store.fill(batch)
            return
        # All batches belong to one delivery, so batch order does not affect deduplication.
        self.store.defer(batch)
        if self.store.waiting_share() >= self._fold_share:
            self.store.fold()

    def catch_up(self) -> None:
        if self.store.exists():
            self.store.fold()


class StreamingPipeline(SilverUpsert):
    """Processes each CSV file from ``stream_text`` through all layers once.

    Bronze and silver are updated on every micro-batch. Gold needs a full scan of silver, so gold
    and the run summary are only written on ``catch_up``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dataset: Dataset, multiline: bool = True
    ) -> None:
        super().__init__(spark, folder, dataset)
        self._ingest = BronzeIngest(spark, folder, dataset, multiline)

    def checkpoint(self) -> str:
        # Both jobs write the same bronze partitions, so they must share a checkpoint.
        return self._ingest.checkpoint()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._ingest.process(batch, batch_id)
        partition = batch_folder(batch_id) if self.store.exists() else ""
        super().process(self.layers.deliveries.rows(part=partition), batch_id)

    def catch_up(self) -> None:
        if self.store.exists():
            self.layers.catch_up("landing folder")


class StreamingProfile(LayerStream):
    """Publishes a group profile of each key's latest row, if valid, after every micro-batch.

    The state holds the latest rows and their value counts. Each batch retracts the counts of
    superseded rows and adds those of their replacements. No other rows are ranked or counted
    again, and integer counts avoid the floating-point drift of running sums. Rows are bucketed by
    key, so a small batch reads only the few row groups that may contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        profile: GroupProfile,
        name: str,
    ) -> None:
        super().__init__(spark, folder, dataset)
        self._profile = profile
        self._output = self.workspace.gold_table(name)
        state_dir = f"{folder}/state/{name}"
        self._rows = IncrementalTable(
            spark, f"{state_dir}/rows", self._latest, SMALL_ROW_GROUPS
        )
        self._counts = IncrementalTable(spark, f"{state_dir}/counts", add_value_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        dataset, profile = self.dataset, self._profile
        columns = dict.fromkeys(
            [*dataset.keys, *dataset.recency, profile.column, *profile.features]
        )
        return with_bucket(
            flag_rows(stream, dataset.rules).select(*columns, QUARANTINE_FLAG),
            dataset.keys,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the rows last, so that a replay still sees their pre-batch state.
        if not self._rows.has(batch_id):
            incoming_df = materialize(
                keep_last(batch, self.dataset.keys, self.dataset.recency)
            )
            changes_df = get_valid_rows(self._changes(incoming_df))
            self._counts.add(self._profile.value_counts(changes_df, "weight"), batch_id)
            self._rows.add(cluster_by_bucket(incoming_df), batch_id)
        write_csv(self._profile.from_value_counts(self._counts.read()), self._output)

    def published(self) -> DataFrame:
        """Read the most recently published profile."""
        return read_csv(self.spark, self._output, self._profile.schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        return cluster_by_bucket(keep_last(df, self.dataset.keys, self.dataset.recency))

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the new latest rows with ``weight`` 1 and the rows they supersede with -1."""
        stored_df = self._rows.increments()
        if stored_df is None:
            return incoming_df.withColumn("weight", lit(1))
        keys = self.dataset.keys
        matched_df = null_safe_semi_join(
            prune_by_bucket(stored_df, incoming_df), incoming_df, keys
        )
        versions_df = union_with_origin({"new": incoming_df, "old": matched_df})
        # Break ties by origin: 'old' > 'new', so a stored row outranks an incoming duplicate.
        window = latest_first_window(keys, [*self.dataset.recency, "origin"])
        rank = row_number().over(window)
        latest_is_new = first("origin").over(window) == "new"
        weight = when(latest_is_new & (rank == 1), 1).when(
            latest_is_new & (rank == 2), -1
        )
        return versions_df.withColumn("weight", weight).filter(isnotnull("weight"))
