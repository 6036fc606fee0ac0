"""Orchestration of the bronze, silver and gold layers."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.operators.frames import create_literal_df
from nightledger.plans.bronze_store import BronzeStore
from nightledger.plans.concurrency import run_concurrently
from nightledger.plans.dataset import BATCH_ID, Dataset
from nightledger.plans.run_record import RunSummary, load_summaries, recorded_run
from nightledger.plans.silver_store import SilverStore
from nightledger.plans.workspace import Workspace
from nightledger.runs.records import LAYERS
from nightledger.sources.deliveries import Source
from nightledger.storage.scratch import materialize, scratch_folder
from nightledger.storage.tables import read_csv, write_csv, write_parquet

log = logging.getLogger(__name__)

ALL_LAYERS = "all"

_MISSING_FILES_TO_LOG = 20


class LayeredJob:
    """Runs the medallion pipeline for one dataset in one workspace.

    Each layer reads the previous layer's stored output and overwrites its own, so runs are safe to
    repeat and a failed run can resume from the layer that failed. Silver is built from all stored
    deliveries, and rows that were released from quarantine stay released.

    ``given_bronze`` is the path of an external, read-only bronze table managed by another job.
    When it is set, this job has no bronze layer of its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        workspace: Workspace,
        given_bronze: str | None = None,
    ) -> None:
        self.spark = spark
        self.dataset = dataset
        self.workspace = workspace
        self.given_bronze = given_bronze
        self.deliveries = BronzeStore(spark, dataset, workspace, given_bronze)
        self.store = SilverStore(spark, dataset, workspace)

    def run(
        self,
        source: Source | None = None,
        layer: str = ALL_LAYERS,
        dry_run: bool = False,
    ) -> RunSummary:
        """Run one layer or all layers and return the stored run summary.

        Bronze is the only layer that needs a source. A dry run checks that the source files exist
        without running any layer. Exceptions are recorded and re-raised.
        """
        layers = LAYERS[1:] if self.given_bronze else LAYERS
        if layer not in (ALL_LAYERS, *layers):
            raise ValueError(
                f"layer must be {ALL_LAYERS} or one of {', '.join(layers)}"
            )
        selected_layers = layers if layer == ALL_LAYERS else (layer,)
        if source is None and (dry_run or "bronze" in selected_layers):
            raise ValueError("the bronze layer and dry runs need a source")

        with recorded_run(self.spark, self.workspace, source and source.label) as run:
            steps = {
                "bronze": partial(self._load_bronze, source, 0),
                "silver": partial(self._build_silver, run.summary),
                "gold": self._publish_gold,
            }
            if dry_run:
                self._check(source)
                run.end("dry_run")
            else:
                for name in selected_layers:
                    run.layer(name, steps[name])
        return run.summary

    def merge(self, bronze_df: DataFrame, delivery: int, label: str) -> RunSummary:
        """Write an incremental delivery to bronze, upsert it into silver and republish gold.

        Number deliveries chronologically, starting at 1; see ``SilverStore.merge``.
        """
        return self._merge(
            lambda: _bronze_counters(self.deliveries.keep(bronze_df, delivery)),
            delivery,
            label,
        )

    def merge_source(self, source: Source, delivery: int) -> RunSummary:
        """Load an incremental delivery from a source and ``merge`` it."""
        return self._merge(
            partial(self._load_bronze, source, delivery), delivery, source.label
        )

    def catch_up(self, label: str) -> RunSummary:
        """Compact streamed increments into silver, publish gold and record per-layer row counts."""

        def compact_silver() -> dict[str, int]:
            self.store.fold()
            return {"rows_in": _get_bronze_row_count(run.summary)} | self.store.sizes()

        with recorded_run(self.spark, self.workspace, label) as run:
            run.layer(
                "bronze", lambda: _bronze_counters(self.deliveries.all_rows().count())
            )
            run.layer("silver", compact_silver)
            run.layer("gold", self._publish_gold)
        return run.summary

    def roll_back(self, batch_ids: Sequence[str] | DataFrame) -> DataFrame:
        """Roll back batches from all layers, as if they had never been loaded.

        Their rows move to the workspace's ``withdrawn`` folder, and the rows they superseded are
        restored. If interrupted, all layers remain readable; call again to finish the rollback.
        Returns the rows removed from silver and quarantine.
        """
        if not isinstance(batch_ids, DataFrame):
            batch_ids = create_literal_df(
                self.spark, zip(batch_ids), f"{BATCH_ID} string"
            )
        batch_ids = materialize(batch_ids.select(BATCH_ID))
        report_path = scratch_folder(self.spark, "rollback")

        def roll_back_bronze() -> dict[str, int]:
            withdrawn_count = self.deliveries.withdraw(batch_ids)
            log.info("Moved %d rows to %s", withdrawn_count, self.workspace.withdrawn)
            remaining_count = self.deliveries.all_rows().count()
            return {
                "rows_in": remaining_count + withdrawn_count,
                "rows_out": remaining_count,
            }

        def roll_back_silver() -> dict[str, int]:
            write_parquet(
                self.store.withdraw(batch_ids, self.deliveries.all_rows()), report_path
            )
            return {"rows_in": _get_bronze_row_count(run.summary)} | self.store.sizes()

        with recorded_run(self.spark, self.workspace, "rollback") as run:
            run.layer("bronze", roll_back_bronze)
            run.layer("silver", roll_back_silver)
            run.layer("gold", self._publish_gold)
        return self.spark.read.parquet(report_path)

    def publish(self, name: str, silver_df: DataFrame) -> int:
        """Rebuild and overwrite one gold table from the given valid rows; return its row count."""
        return write_csv(
            self.dataset.gold[name].build(silver_df), self.workspace.gold_table(name)
        )

    def bronze(self) -> DataFrame:
        """Read the initial bronze load, excluding incremental deliveries."""
        return self.deliveries.rows()

    def gold(self, name: str) -> DataFrame:
        """Read a published gold table."""
        return read_csv(
            self.spark, self.workspace.gold_table(name), self.dataset.gold[name].schema
        )

    def summaries(self) -> list[dict]:
        """Load this workspace's run summaries, oldest first."""
        return load_summaries(self.spark, self.workspace.summary_file)

    def counters(self) -> DataFrame:
        """Flatten the run summaries into one row per run (numbered from 1), layer and counter."""
        return create_literal_df(
            self.spark,
            (
                (run_number, entry.get("status"), layer, metric, value)
                for run_number, entry in enumerate(self.summaries(), start=1)
                for layer, counters in (entry.get("layers") or {}).items()
                for metric, value in counters.items()
            ),
            "run_no int, status string, layer string, metric string, value bigint",
        )

    def _check(self, source: Source) -> None:
        report_path = self.workspace.source_check
        file_count = write_parquet(source.availability(), report_path)
        missing_df = self.spark.read.parquet(report_path).filter(~col("source_exists"))
        log.info(
            "[Dry-run] Checked %d files of %s; see %s",
            file_count,
            source.label,
            report_path,
        )
        if sample_files := [
            row.source_file for row in missing_df.take(_MISSING_FILES_TO_LOG)
        ]:
            log.warning(
                "[Dry-run] %d are missing, such as %s",
                missing_df.count(),
                ", ".join(sample_files),
            )
        for name in ("bronze", "silver", "quarantine", "gold"):
            log.info(
                "[Dry-run] Would write %s to %s", name, getattr(self.workspace, name)
            )

    def _load_bronze(self, source: Source, delivery: int) -> dict[str, int]:
        log.info("Reading %s", source.label)
        source_data = source.read(self.dataset.schema, taken=self.dataset.derived)
        row_count, reject_count = self.deliveries.load(source_data, delivery)
        if reject_count:
            log.warning("Set %d unreadable lines aside", reject_count)
        return _bronze_counters(row_count)

    def _build_silver(self, summary: RunSummary) -> dict[str, int]:
        bronze_df = self.deliveries.all_rows()
        incremental_numbers = self.deliveries.later_deliveries()
        if missing := sorted(
            self.store.merged_deliveries().difference(incremental_numbers)
        ):
            raise FileNotFoundError(
                f"a rebuild would lose deliveries {missing}: no bronze is stored"
            )
        # If this run wrote the initial load, reuse its row count instead of rescanning bronze.
        has_row_count = "bronze" in summary.layers and not incremental_numbers
        actions = {
            "rows_in": (
                partial(_get_bronze_row_count, summary)
                if has_row_count
                else bronze_df.count
            ),
            "sizes": partial(self.store.rebuild, bronze_df),
        }
        rows_in, row_counts = run_concurrently(self.spark, actions).values()
        if self.store.repeat_releases():
            row_counts = self.store.sizes()
        log.info("Dropped %d superseded rows", rows_in - sum(row_counts.values()))
        log.info("Put %d rows in quarantine", row_counts["rows_quarantined"])
        return {"rows_in": rows_in} | row_counts

    def _merge(
        self, load_bronze: Callable[[], dict[str, int]], delivery: int, label: str
    ) -> RunSummary:
        if delivery < 1:
            raise ValueError("later deliveries are numbered from 1")

        def upsert_silver() -> dict[str, int]:
            self.store.merge(self.deliveries.rows(delivery), delivery)
            return {"rows_in": _get_bronze_row_count(run.summary)} | self.store.sizes()

        with recorded_run(self.spark, self.workspace, label) as run:
            run.layer("bronze", load_bronze)
            run.layer("silver", upsert_silver)
            run.layer("gold", self._publish_gold)
        return run.summary

    def _publish_gold(self) -> dict[str, int]:
        silver_df = self.store.silver()
        return run_concurrently(
            self.spark,
            {
                name: partial(self.publish, name, silver_df)
                for name in self.dataset.gold
            },
        )


def _bronze_counters(row_count: int) -> dict[str, int]:
    return {"rows_in": row_count, "rows_out": row_count}


def _get_bronze_row_count(summary: RunSummary) -> int:
    return summary.layers["bronze"]["rows_out"]
