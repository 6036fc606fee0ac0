"""Storage for the silver and quarantine tables, which together hold one row per key."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from nightledger.operators.dedup import keep_last
from nightledger.operators.frames import create_literal_df, union_by_name
from nightledger.operators.joins import (
    bloom_prefilter,
    bloom_rejected_rows,
    null_safe_semi_join,
    null_safe_anti_join,
)
from nightledger.operators.validation import (
    QUARANTINE_FLAG,
    QUARANTINE_REASON,
    RULES_PER_PASS,
    Rule,
    count_violations,
    flag_rows,
    mark_valid,
    get_quarantined_rows,
    get_valid_rows,
)
from nightledger.plans.concurrency import run_concurrently
from nightledger.plans.dataset import BATCH_ID, DELIVERY, Dataset
from nightledger.plans.layers import validate_and_deduplicate
from nightledger.plans.workspace import Workspace
from nightledger.sources.deliveries import ROW_SEQ
from nightledger.storage import files
from nightledger.storage.increments import IncrementalTable, Manifest, merge_schemas
from nightledger.storage.scratch import (
    materialize,
    materialize_and_count,
    scratch_scope,
)
from nightledger.storage.switch import FileCommitter, FileReplacement
from nightledger.storage.tables import nan_to_null, write_parquet, write_split

_FILE = "_file"


class SilverStore:
    """A workspace's silver and quarantine tables, stored as plain Parquet for external readers.

    Changes are first written as increments under the silver folder's ``_upserts``. Each increment
    covers both tables, so a key moves between them atomically. Compaction (``fold``) then rewrites
    the files containing the affected keys and swaps them in. Only streaming jobs leave increments
    pending; this class merges them with the base files on read.
    """

    def __init__(
        self, spark: SparkSession, dataset: Dataset, workspace: Workspace
    ) -> None:
        self._spark = spark
        self._dataset = dataset
        self._workspace = workspace
        self._folders = {False: workspace.silver, True: workspace.quarantine}
        self._switch = FileCommitter(spark, workspace.changes)
        self._upserts = self._upserts_in(workspace.silver)
        self._released = IncrementalTable(
            spark, f"{workspace.changes}/released", _deduplicate
        )

    def exists(self) -> bool:
        """Return whether the tables exist and their last full build completed."""
        self._switch.finish()
        return self._upserts.manifest() is not None

    def create(self) -> None:
        """Initialize both tables with no rows. Their folders must be empty."""
        self._claim_folders()
        self._upserts.create(
            validate_and_deduplicate(self._no_bronze_rows(), self._dataset).schema
        )

    def rebuild(self, bronze: DataFrame) -> dict[str, int]:
        """Rebuild both tables from bronze and return their row counts, as in ``sizes``."""
        validated_df = self._refine(bronze)
        # Until both folders are written, a reader could see a key in both tables or in neither.
        if self.exists():
            self._upserts.withdraw()
        row_counts = self._write_refined(validated_df, *self._folders.values())
        return dict(zip(("rows_valid", "rows_quarantined"), row_counts))

    def is_blank(self) -> bool:
        """Return True if nothing has been written since ``create``."""
        has_pending = bool(self._require_manifest().parts)
        return not has_pending and not any(
            map(self._data_files, self._folders.values())
        )

    def fill(self, bronze: DataFrame) -> None:
        """Load empty tables. Equivalent to ``defer`` then ``fold``, but writes rows only once."""
        if not self.is_blank():
            raise FileExistsError(f"{self._workspace.silver} has been written to")
        validated_df = self._refine_arrivals(bronze)
        schema = merge_schemas(self._require_manifest().schema, validated_df.schema)
        staging_dirs = {flag: self._switch.staging_folder() for flag in self._folders}
        self._write_refined(validated_df.select(schema.names), *staging_dirs.values())
        self._switch.commit(
            FileReplacement(self._folders[flag], [], staging_dirs[flag])
            for flag in staging_dirs
        )

    def merge(self, bronze: DataFrame, delivery: int) -> None:
        """Upsert bronze rows, with the same result as a full rebuild from old and new rows.

        The input may have missing or new columns. Recency ties go to the higher delivery number.
        Merging a delivery is idempotent.
        """
        self.defer(bronze.withColumn(DELIVERY, lit(delivery)))
        self.fold()

    def defer(self, bronze: DataFrame) -> None:
        """Upsert bronze rows as an increment, deferring the base file rewrite until ``fold``."""
        self._require_manifest()
        self._upserts.add(self._refine_arrivals(bronze))

    def waiting_share(self) -> float:
        """Return the fraction of stored rows that are pending compaction."""
        manifest = self._require_manifest()
        pending_count = manifest.row_count
        base_count = self._folded(manifest.schema).count()
        return pending_count / max(pending_count + base_count, 1)

    def fold(self) -> None:
        """Compact any pending increments into the base files."""
        if self._require_manifest().parts:
            changes_df = _with_delivery_number(self._upserts.increments())
            self._rewrite(
                changes_df,
                lambda existing_df: self._winners(
                    union_by_name(existing_df, changes_df)
                ),
            )

    def release(self, rules: Sequence[Rule]) -> DataFrame:
        """Move quarantined rows that pass ``rules`` to silver and record the release.

        Returns all previously quarantined rows, with their violation count in ``broken_rules``.
        """
        violation_count = col("broken_rules")
        checked_df = self.quarantine().withColumn("broken_rules", lit(0))
        for rule_batch in list(batched(rules, RULES_PER_PASS)) or [()]:
            checked_df = materialize(
                checked_df.withColumn(
                    "broken_rules", violation_count + count_violations(rule_batch)
                )
            )
        passed_df = checked_df.filter(violation_count == 0).drop("broken_rules")
        self._released.add(passed_df.select(self._identity))
        self._admit(passed_df)
        return checked_df

    def repeat_releases(self) -> bool:
        """Reapply recorded releases after a rebuild. Return False if none were recorded."""
        released_df = self._released.increments()
        if released_df is not None:
            self._admit(
                null_safe_semi_join(self.quarantine(), released_df, self._identity)
            )
        return released_df is not None

    def withdraw(self, batch_ids: DataFrame, remaining_bronze: DataFrame) -> DataFrame:
        """Roll back the given batches, restoring the latest remaining row for each affected key.

        Returns the removed rows.
        """
        self.fold()
        keys = self._dataset.keys
        removed_df, row_count = materialize_and_count(
            self.rows().join(batch_ids, BATCH_ID, "left_semi")
        )
        if row_count:
            latest_df = self._refine(
                bloom_prefilter(remaining_bronze, removed_df, keys)
            )
            restored_df = null_safe_semi_join(
                _with_delivery_number(latest_df), removed_df, keys
            )
            self._rewrite(
                removed_df,
                lambda rows: union_by_name(
                    null_safe_anti_join(rows, removed_df, keys), restored_df
                ),
            )
            self.repeat_releases()
        return removed_df

    def snapshot(self, workspace: Workspace) -> "SilverStore":
        """Copy the current tables to a new workspace."""
        rows = self.rows()
        target_store = SilverStore(self._spark, self._dataset, workspace)
        target_store._claim_folders()
        self._write(rows, workspace.silver, workspace.quarantine)
        return target_store

    def silver(self) -> DataFrame:
        """Return the current valid rows."""
        return get_valid_rows(self.rows())

    def quarantine(self) -> DataFrame:
        """Return the current quarantined rows with their failure reasons."""
        return get_quarantined_rows(self.rows())

    def sizes(self) -> dict[str, int]:
        """Return the current ``rows_valid`` and ``rows_quarantined`` counts."""
        counts = self.rows().agg(
            count_if(~col(QUARANTINE_FLAG)).alias("rows_valid"),
            count_if(QUARANTINE_FLAG).alias("rows_quarantined"),
        )
        return counts.first().asDict()

    def merged_deliveries(self) -> set[int]:
        """Return the numbers of the incremental deliveries that have rows in either table."""
        if not self.exists() or DELIVERY not in self._require_manifest().schema.names:
            return set()
        return {
            row[DELIVERY] for row in self.rows().select(DELIVERY).distinct().collect()
        } - {0}

    def rows(self) -> DataFrame:
        """Return the current row for each key, with the quarantine columns and ``_delivery``."""
        manifest = self._require_manifest()
        base_df = self._folded(manifest.schema).drop(_FILE)
        if not manifest.row_count:
            return base_df
        changes_df = _with_delivery_number(self._upserts.increments())
        keys = self._dataset.keys
        latest_df = self._winners(
            union_by_name(bloom_prefilter(base_df, changes_df, keys), changes_df)
        )
        return union_by_name(bloom_rejected_rows(base_df, changes_df, keys), latest_df)

    def _admit(self, quarantined_df: DataFrame) -> None:
        self._upserts.add(
            mark_valid(quarantined_df).select(self._require_manifest().schema.names)
        )
        self.fold()

    def _rewrite(
        self, changes_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``update_fn`` to rows with changed keys (plus Bloom false positives) and commit.

        Other rows are not shuffled, and are copied only if they share a file with an affected row.
        """
        schema = self._require_manifest().schema
        keys = self._dataset.keys
        stale_files = self._files_to_rewrite(changes_df, schema)
        existing_df = self._folded(schema, stale_files).drop(_FILE)
        staging_dirs = {flag: self._switch.staging_folder() for flag in self._folders}
        with scratch_scope():
            updated_df = materialize(
                update_fn(bloom_prefilter(existing_df, changes_df, keys))
            )
            rows = union_by_name(
                bloom_rejected_rows(existing_df, changes_df, keys), updated_df
            )
            self._write(rows.select(schema.names), *staging_dirs.values())
        self._switch.commit(
            FileReplacement(self._folders[flag], stale_files[flag], staging_dirs[flag])
            for flag in staging_dirs
        )

    def _files_to_rewrite(
        self, changes_df: DataFrame, schema: StructType
    ) -> dict[bool, list[str]]:
        """Return the files that may contain a changed key.

        If columns were added, return all files, since readers may infer the schema from any file.
        """
        data_files = {
            flag: self._data_files(folder) for flag, folder in self._folders.items()
        }
        quarantine = self._workspace.quarantine
        if (
            not data_files[True]
            or self._spark.read.parquet(quarantine).columns != schema.names
        ):
            return data_files
        candidates_df = bloom_prefilter(
            self._folded(schema), changes_df, self._dataset.keys
        )
        matched_files = (
            candidates_df.select(QUARANTINE_FLAG, _FILE).distinct().collect()
        )
        return {
            flag: [row[_FILE] for row in matched_files if row[QUARANTINE_FLAG] == flag]
            for flag in data_files
        }

    def _write(self, rows: DataFrame, silver: str, quarantine: str) -> None:
        writes = {
            "silver": partial(write_parquet, get_valid_rows(rows), silver),
            "quarantine": partial(
                write_parquet, get_quarantined_rows(rows), quarantine
            ),
        }
        run_concurrently(self._spark, writes)
        self._upserts_in(silver).create(rows.schema)

    def _write_refined(
        self, validated_df: DataFrame, silver: str, quarantine: str
    ) -> tuple[int, int]:
        """Write both tables, evaluating the newly flagged rows once, and return the row counts."""

        def write_quarantine(invalid_df: DataFrame) -> int:
            with_reasons_df = flag_rows(invalid_df, self._dataset.rules).select(
                validated_df.columns
            )
            return write_parquet(with_reasons_df, quarantine)

        row_counts = write_split(
            validated_df.drop(QUARANTINE_REASON),
            QUARANTINE_FLAG,
            silver,
            write_quarantine,
        )
        self._upserts_in(silver).create(validated_df.schema)
        return row_counts

    def _folded(
        self, schema: StructType, file_names: dict[bool, list[str]] | None = None
    ) -> DataFrame:
        """Read both tables' base files, or only ``file_names``, adding a ``_file`` name column."""

        def read_base_files(is_quarantine: bool) -> DataFrame:
            folder = self._folders[is_quarantine]
            paths = (
                [folder]
                if file_names is None
                else [f"{folder}/{name}" for name in file_names[is_quarantine]]
            )
            rows = self._spark.read.schema(schema).parquet(*(paths or [folder]))
            with_file_df = rows.withColumn(_FILE, col("_metadata.file_name"))
            return with_file_df if paths else with_file_df.limit(0)

        # Literal flags let the optimizer prune the scan of a folder that the query does not need.
        quarantined_df = read_base_files(True).withColumn(QUARANTINE_FLAG, lit(True))
        return _with_delivery_number(
            quarantined_df.unionByName(mark_valid(read_base_files(False)))
        )

    def _refine(self, bronze: DataFrame) -> DataFrame:
        return validate_and_deduplicate(
            bronze, self._dataset, self._recency if DELIVERY in bronze.columns else ()
        )

    def _refine_arrivals(self, bronze: DataFrame) -> DataFrame:
        return self._refine(union_by_name(self._no_bronze_rows(), nan_to_null(bronze)))

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        # A released row differs from its quarantined version only by the flag, so it breaks the tie.
        flagged_df = _with_delivery_number(versions_df).withColumn(
            "_is_valid", ~col(QUARANTINE_FLAG)
        )
        latest_df = keep_last(
            flagged_df, self._dataset.keys, [*self._recency, "_is_valid"]
        )
        return latest_df.select(versions_df.columns)

    @property
    def _recency(self) -> list[str]:
        """Ordering columns. ``ROW_SEQ`` is last because it is only comparable within a delivery."""
        return sorted(
            [*self._dataset.recency, DELIVERY], key=lambda column: column == ROW_SEQ
        )

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self._dataset.keys, *self._dataset.recency]))

    def _upserts_in(self, silver: str) -> IncrementalTable:
        return IncrementalTable(self._spark, f"{silver}/_upserts", self._winners)

    def _data_files(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self._spark, folder)
            if name.endswith(".parquet")
        ]

    def _claim_folders(self) -> None:
        for folder in self._folders.values():
            if files.list_names(self._spark, folder):
                raise FileExistsError(f"{folder} is not empty")
            files.make_folder(self._spark, folder)

    def _require_manifest(self) -> Manifest:
        self._switch.finish()
        manifest = self._upserts.manifest()
        if manifest is None:
            raise FileNotFoundError(
                f"no complete silver layer is in {self._workspace.silver}"
            )
        return manifest

    def _no_bronze_rows(self) -> DataFrame:
        return create_literal_df(self._spark, [], self._dataset.bronze_schema)


def _with_delivery_number(rows: DataFrame) -> DataFrame:
    """Default the delivery number to 0, since initial load rows are stored without one."""
    delivery_number = zeroifnull(DELIVERY) if DELIVERY in rows.columns else lit(0)
    return rows.withColumn(DELIVERY, delivery_number)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
