"""Bronze layer storage for the initial load and subsequent incremental deliveries."""

import json
import posixpath
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from nightledger.operators.frames import create_literal_df, union_by_name
from nightledger.plans.dataset import BATCH_ID, DELIVERY, Dataset
from nightledger.plans.layers import to_bronze
from nightledger.plans.workspace import Workspace
from nightledger.sources.csv_lines import REJECTED_COLUMN
from nightledger.sources.deliveries import ROW_SEQ, SOURCE_FILE, Delivery
from nightledger.sources.text_files import relative_file_path
from nightledger.storage import files
from nightledger.storage.increments import merge_schemas
from nightledger.storage.switch import FileCommitter, FileReplacement
from nightledger.storage.tables import (
    is_complete,
    is_split_incomplete,
    read_parquet,
    write_parquet,
    write_split,
)

_REJECTS_SCHEMA = "line_id bigint, source_file string, problem string, line string"

# Sidecar file with the full schema, written when a bronze folder has more columns than the dataset.
_COLUMNS_FILE = "_columns.json"


class BronzeStore:
    """Stores the inputs to silver. ``external_path`` is an initial load managed by another job."""

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        workspace: Workspace,
        external_path: str | None = None,
    ) -> None:
        self._spark = spark
        self._dataset = dataset
        self._workspace = workspace
        self._given = external_path
        self._switch = FileCommitter(spark, workspace.changes)

    def load(
        self, delivery: Delivery, delivery_number: int = 0, part: str = ""
    ) -> tuple[int, int]:
        """Add ingestion metadata to a delivery and overwrite its stored rows and rejected lines.

        Returns the row and reject counts. If ``part`` is set, only that subfolder is overwritten.
        """
        target = self._of_delivery(delivery_number)
        folder, rejects_folder = (
            f"{root}/{part}".rstrip("/") for root in (target.bronze, target.rejects)
        )
        if not delivery.can_have_rejects:
            return (
                self.keep(to_bronze(delivery.records, self._dataset), delivery_number),
                0,
            )

        # Rows and rejects share one write, with rejects serialized into the source file column.
        is_rejected = isnotnull(REJECTED_COLUMN)
        reject = struct(ROW_SEQ, SOURCE_FILE, f"{REJECTED_COLUMN}.*").cast(
            f"struct<{_REJECTS_SCHEMA}>"
        )
        file_or_reject = when(is_rejected, to_json(reject)).otherwise(col(SOURCE_FILE))
        flagged_df = delivery.records.withColumns(
            {SOURCE_FILE: file_or_reject, REJECTED_COLUMN: is_rejected}
        )

        def write_rejects(rejects_df: DataFrame) -> int:
            parsed_df = rejects_df.select(
                inline(array(from_json(SOURCE_FILE, _REJECTS_SCHEMA)))
            )
            return write_parquet(parsed_df, rejects_folder)

        bronze_df = to_bronze(flagged_df, self._dataset)
        counts = write_split(bronze_df, REJECTED_COLUMN, folder, write_rejects)
        self._note_columns(target.bronze, bronze_df.drop(REJECTED_COLUMN).schema)
        return counts

    def keep(self, bronze_df: DataFrame, delivery_number: int = 0) -> int:
        """Overwrite a delivery with rows that already have ingestion metadata; return the count."""
        folder = self._of_delivery(delivery_number).bronze
        aligned_df = union_by_name(
            create_literal_df(self._spark, [], self._dataset.bronze_schema), bronze_df
        )
        merged_schema = merge_schemas(self._dataset.bronze_schema, aligned_df.schema)
        row_count = write_parquet(aligned_df, folder)
        self._note_columns(folder, merged_schema)
        return row_count

    def rows(self, delivery_number: int = 0, part: str = "") -> DataFrame:
        """Read one delivery, or one of its subfolders."""
        self._switch.finish()
        folder = self._folder(delivery_number)
        if files.exists(self._spark, folder) and not is_split_incomplete(
            self._spark, folder
        ):
            schema = self._schema(folder)
            df = read_parquet(self._spark, f"{folder}/{part}".rstrip("/"), schema)
            # An interrupted write leaves a folder without data files.
            if part or is_complete(self._spark, folder) or df.inputFiles():
                return df if df.columns == schema.names else df.select(schema.names)
        raise FileNotFoundError(f"no bronze layer is stored in {folder}")

    def later_deliveries(self) -> list[int]:
        """Return the delivery numbers of all fully written incremental deliveries."""
        names = files.list_names(self._spark, self._workspace.later_deliveries)
        numbers = (int(name) for name in names if name.isdecimal())
        return [
            number
            for number in numbers
            if is_complete(self._spark, self._folder(number))
        ]

    def all_rows(self) -> DataFrame:
        """Union all deliveries, adding a ``_delivery`` column if there is more than one."""
        incremental_numbers = self.later_deliveries()
        dfs = (
            self.rows(n).withColumn(DELIVERY, lit(n)) for n in [0, *incremental_numbers]
        )
        return union_by_name(*dfs) if incremental_numbers else self.rows()

    def withdraw(self, batch_ids: DataFrame) -> int:
        """Move the given batches to the workspace's ``withdrawn`` folder and return the row count.

        Only files that contain rows from these batches are rewritten.
        """
        if self._given:
            raise ValueError(
                f"{self._given} belongs to another job, and is never changed"
            )
        return sum(
            self._withdraw_from(n, batch_ids) for n in [0, *self.later_deliveries()]
        )

    def _files_with(self, batch_ids: DataFrame, folder: str) -> dict[str, list[str]]:
        """Return the names of files containing the given batches, grouped by parent folder."""
        df = self._spark.read.schema(self._dataset.bronze_schema).parquet(folder)
        batch_files_df = df.select(
            BATCH_ID, relative_file_path(self._spark, folder).alias("path")
        ).distinct()
        matched_df = (
            batch_files_df.join(batch_ids, BATCH_ID, "left_semi")
            .select("path")
            .distinct()
        )
        files_by_folder = defaultdict(list)
        for subfolder, name in sorted(
            posixpath.split(row.path) for row in matched_df.collect()
        ):
            files_by_folder[f"{folder}/{subfolder}".rstrip("/")].append(name)
        return files_by_folder

    def _withdraw_from(self, delivery_number: int, batch_ids: DataFrame) -> int:
        schema = self.rows(delivery_number).schema
        affected_files = self._files_with(batch_ids, self._folder(delivery_number))
        if not affected_files:
            return 0
        paths = (
            f"{parent}/{name}"
            for parent in affected_files
            for name in affected_files[parent]
        )
        flags_df = batch_ids.select(BATCH_ID, lit(True).alias("_leaves")).distinct()
        flagged_df = (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .join(flags_df, BATCH_ID, "left")
            .select(*schema.names, isnotnull("_leaves").alias("_leaves"))
        )
        retained_folder = self._switch.staging_folder()
        withdrawn_folder = self._switch.staging_folder()
        write_withdrawn = partial(write_parquet, folder=withdrawn_folder)
        _, row_count = write_split(
            flagged_df, "_leaves", retained_folder, write_withdrawn
        )
        first_folder, *other_folders = affected_files
        self._switch.commit(
            [
                FileReplacement(self._workspace.withdrawn, [], withdrawn_folder),
                FileReplacement(
                    first_folder, affected_files[first_folder], retained_folder
                ),
                *(
                    FileReplacement(parent, affected_files[parent])
                    for parent in other_folders
                ),
            ]
        )
        return row_count

    def _of_delivery(self, delivery_number: int) -> Workspace:
        return (
            self._workspace.for_delivery(delivery_number)
            if delivery_number
            else self._workspace
        )

    def _folder(self, delivery_number: int) -> str:
        return (not delivery_number and self._given) or self._of_delivery(
            delivery_number
        ).bronze

    def _schema(self, folder: str) -> StructType:
        schema_json = files.read_bytes(self._spark, f"{folder}/{_COLUMNS_FILE}")
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else self._dataset.bronze_schema
        )

    def _note_columns(self, folder: str, written_schema: StructType) -> None:
        current_schema = self._schema(folder)
        merged_schema = merge_schemas(current_schema, written_schema)
        if len(merged_schema) > len(current_schema):
            files.write_text(
                self._spark, f"{folder}/{_COLUMNS_FILE}", merged_schema.json()
            )
