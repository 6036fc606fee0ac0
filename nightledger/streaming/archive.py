"""A durable archive of rotating log files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, format_string, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from nightledger.operators.frames import create_literal_df, union_by_name
from nightledger.sources.rotating_logs import list_subfolders, read_new_lines
from nightledger.storage import files
from nightledger.storage.scratch import scratch_folder
from nightledger.storage.tables import stream_parquet, write_parquet, write_split
from nightledger.streaming.base import StreamJob

log = logging.getLogger(__name__)

_LINES_SCHEMA = "site_id bigint, line_no bigint, line string"
_CURSORS_SCHEMA = "site_id bigint, cursor string"
_SITES_SCHEMA = "site_id bigint, subfolder string, cursor string"
_SITE_FOLDER_PATTERN = r"\Asite_id=(-?[0-9]+)\z"


class LogArchive(StreamJob):
    """Ingests every line of each site's logs exactly once, before rotation discards it.

    Each site has a ``site_id=<number>`` folder in ``log_root``, with the active file ``name`` and
    its backups ``name.1``, ``name.2`` and so on; files directly in ``log_root`` belong to site 0.
    Source files are never modified. Each poll writes the new lines of all sites together with the
    updated cursors and commits with a single rename, so it is safe to interrupt at any point.
    """

    def __init__(
        self, spark: SparkSession, folder: str, log_root: str, name: str = "job.log"
    ) -> None:
        super().__init__(spark, folder)
        self._logs = log_root
        self._name = name
        self._looks = f"{folder}/lines"
        files.make_folder(spark, self._looks)

    def follow(self, interval: str | None = None) -> StreamingQuery:
        """Poll the logs at an interval such as '1 minute', or once if none is given."""
        trigger_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return self.start(trigger_df, interval)

    def checkpoint(self) -> str:
        # The archive tracks its own progress, so the trigger stream needs no durable checkpoint.
        return scratch_folder(self.spark, "ticks")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        commits = files.list_names(self.spark, self._looks)
        observation = Observation()
        kind = col("kind")
        staging_path = f"{self.folder}/next_look"
        polled_df = (
            read_new_lines(self._sites(commits), self._logs, self._name)
            .observe(observation, count_if(kind == "gap").alias("gaps"))
            .filter(kind != "gap")
            .select("site_id", "line_no", "line", (kind == "cursor").alias("is_cursor"))
        )

        def write_cursors(df: DataFrame) -> int:
            cursors_df = df.select("site_id", col("line").alias("cursor"))
            return write_parquet(cursors_df, f"{staging_path}/_cursors")

        line_count, _ = write_split(polled_df, "is_cursor", staging_path, write_cursors)
        if gap_count := observation.get["gaps"]:
            log.warning(
                "At %d sites the last file read has vanished; lines may be lost",
                gap_count,
            )
        if line_count or not commits:
            files.move(
                self.spark, staging_path, f"{self._looks}/look-{len(commits):010d}"
            )

    def lines(self) -> DataFrame:
        """Return the archive in the log reports' input schema; ``line_id`` starts at 1 per site."""
        lines_df = self.spark.read.schema(_LINES_SCHEMA).parquet(
            self._looks, recursiveFileLookup=True
        )
        return lines_df.withColumnRenamed("line_no", "line_id")

    def stream(self) -> DataFrame:
        """Return ``lines`` as a stream in write order, for downstream log jobs."""
        stream_df = stream_parquet(self.spark, self._looks, _LINES_SCHEMA)
        return stream_df.withColumnRenamed("line_no", "line_id")

    def _sites(self, commits: list[str]) -> DataFrame:
        """Return all current and previously seen sites, each with its cursor if it has one."""
        site_id = regexp_extract("subfolder", _SITE_FOLDER_PATTERN, 1)
        site_folders_df = list_subfolders(self.spark, self._logs).filter(site_id != "")
        site_dfs = [
            create_literal_df(self.spark, [(0, "", None)], _SITES_SCHEMA),
            site_folders_df.withColumn("site_id", site_id.cast("bigint")),
        ]
        if commits:
            cursors_path = f"{self._looks}/{commits[-1]}/_cursors/*.parquet"
            site_dfs.append(
                self.spark.read.schema(_CURSORS_SCHEMA).parquet(cursors_path)
            )
        subfolder = coalesce(F.max("subfolder"), format_string("site_id=%d", "site_id"))
        return (
            union_by_name(*site_dfs)
            .repartition(self.spark.sparkContext.defaultParallelism, "site_id")
            .groupBy("site_id")
            .agg(subfolder.alias("subfolder"), F.max("cursor").alias("cursor"))
        )
