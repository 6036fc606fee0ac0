"""Source types for loading the bronze layer."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, length, lit, struct
from pyspark.sql.types import StructType

from nightledger.functions.csv_text import ends_inside_quotes
from nightledger.operators.frames import create_literal_df
from nightledger.sources.csv_lines import REJECTED_COLUMN, CsvLines
from nightledger.sources.text_files import (
    IdAllocator,
    file_name,
    is_hidden,
    list_files,
    number_lines,
    read_text,
)
from nightledger.sources.wrapped_lines import merge_multiline_records
from nightledger.storage import files
from nightledger.storage.tables import read_parquet

ROW_SEQ = "row_seq"
SOURCE_FILE = "_source_file"

_AVAILABILITY_SCHEMA = "source_file string, source_exists boolean"

# Hidden files that do not match are treated as marker or checksum files rather than data.
_CSV_NAME_PATTERN = r"(?i)\.csv(\.(gz|bz2|zst))?$"


@dataclass(frozen=True)
class Delivery:
    """Rows with their ``_source_file`` and, if read from text, ``row_seq`` and ``_rejected``."""

    records: DataFrame

    @property
    def can_have_rejects(self) -> bool:
        """Whether the records were parsed from text and so may include rejected lines."""
        return REJECTED_COLUMN in self.records.columns

    @property
    def rows(self) -> DataFrame:
        """The accepted records."""
        is_accepted = isnull(REJECTED_COLUMN) if self.can_have_rejects else lit(True)
        return self.records.filter(is_accepted).drop(REJECTED_COLUMN)

    @property
    def rejects(self) -> DataFrame:
        """The rejected lines, with ``line_id``, ``source_file``, ``problem`` and ``line``."""
        rejected = self.records.filter(isnotnull(REJECTED_COLUMN))
        lineage_cols = col(ROW_SEQ).alias("line_id"), col(SOURCE_FILE).alias(
            "source_file"
        )
        return rejected.select(*lineage_cols, f"{REJECTED_COLUMN}.*")


class Source(ABC):
    """Base class for data sources."""

    @property
    @abstractmethod
    def label(self) -> str:
        """The source's display name in logs and run summaries."""

    @abstractmethod
    def availability(self) -> DataFrame:
        """Return ``source_file`` and ``source_exists`` for every file that a load requires."""

    @abstractmethod
    def read(self, schema: StructType, taken: Collection[str] = ()) -> Delivery:
        """Read the source using ``schema``. Extra columns never use the names in ``taken``."""


def csv_delivery(parsed: CsvLines) -> Delivery:
    """Wrap parsed lines in a ``Delivery``, using each line's id as its ``row_seq``."""
    renames = {"line_id": ROW_SEQ, "source_file": SOURCE_FILE}
    return Delivery(parsed.records().withColumnsRenamed(renames))


def csv_file_lines(
    text_df: DataFrame, multiline: bool, allocate_ids: IdAllocator | None = None
) -> DataFrame:
    """Return the records of CSV files as lines, numbered in file name order."""
    name, observation = file_name(), Observation()
    observed_df = text_df.observe(
        observation, count_if(ends_inside_quotes(col("line"))).alias("open_lines")
    )
    # Sort a file's parts by path length so that part-99999 comes before part-100000.
    lines = number_lines(
        observed_df, {"source_file": name}, struct(name, length("path")), allocate_ids
    )
    return (
        merge_multiline_records(lines)
        if multiline and observation.get["open_lines"]
        else lines
    )


def raise_on_hidden_files(folder: str, names: Iterable[str]) -> None:
    """Raise ``OSError`` listing the given hidden files, if any, which Spark would silently skip."""
    if hidden := sorted(names):
        raise OSError(
            f"rename {', '.join(hidden)} in {folder}: Spark skips '_' and '.' names"
        )


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the CSV files in a folder that Spark would skip."""
    paths = files.walk(spark, folder)
    return [
        path for path in paths if is_hidden(path) and re.search(_CSV_NAME_PATTERN, path)
    ]


@dataclass(frozen=True)
class CsvFolder(Source):
    """CSV files in a folder: those in ``names``, or by default all files, including subfolders.

    Columns outside the schema are kept as strings. Quoted cells may contain line breaks, unless
    ``multiline`` is disabled. Loading fails if a file's name starts with '_' or '.'.
    """

    spark: SparkSession
    folder: str
    names: Sequence[str] = ()
    multiline: bool = True

    @property
    def label(self) -> str:
        return ", ".join(self.names) or self.folder

    def availability(self) -> DataFrame:
        if not self.names and files.exists(self.spark, self.folder):
            is_data_file = ~col("is_hidden") | col("source_file").rlike(
                _CSV_NAME_PATTERN
            )
            return _mark_all_present(
                list_files(self.spark, self.folder).filter(is_data_file)
            )
        paths = {name: f"{self.folder}/{name}" for name in self.names} or {
            self.folder: self.folder
        }
        rows = ((name, files.exists(self.spark, path)) for name, path in paths.items())
        return create_literal_df(self.spark, rows, _AVAILABILITY_SCHEMA)

    def read(self, schema: StructType, taken: Collection[str] = ()) -> Delivery:
        names_to_check = self.names or list_hidden_csv_files(self.spark, self.folder)
        raise_on_hidden_files(self.folder, filter(is_hidden, names_to_check))
        text_df = read_text(self.spark, self.folder, self.names)
        lines = csv_file_lines(text_df, self.multiline, self._start_at_zero)
        return csv_delivery(CsvLines(lines, schema, taken=taken))

    def _start_at_zero(self, line_count: int) -> int:
        if not line_count:
            # An empty load would overwrite every layer with empty data.
            raise FileNotFoundError(f"there is not a single line in {self.label}")
        return 0


@dataclass(frozen=True)
class CsvManifest(Source):
    """The files in a folder listed in a manifest's ``source_file``, parsed as in ``CsvFolder``."""

    folder: str
    manifest: DataFrame
    multiline: bool = True

    @property
    def label(self) -> str:
        return self.folder

    def availability(self) -> DataFrame:
        return self._listed().select(
            "source_file", isnotnull("is_hidden").alias("source_exists")
        )

    def read(self, schema: StructType, taken: Collection[str] = ()) -> Delivery:
        if (
            unreadable := self._listed()
            .filter(~col("is_hidden").eqNullSafe(False))
            .first()
        ):
            if unreadable.is_hidden:
                raise_on_hidden_files(self.folder, [unreadable.source_file])
            raise FileNotFoundError(f"{unreadable.source_file} is not in {self.folder}")
        lines = csv_file_lines(
            read_text(self.manifest.sparkSession, self.folder), self.multiline
        )
        return csv_delivery(CsvLines(lines, schema, self.manifest, taken))

    def _listed(self) -> DataFrame:
        existing = list_files(self.manifest.sparkSession, self.folder)
        return (
            self.manifest.select("source_file")
            .distinct()
            .join(existing, "source_file", "left")
        )


@dataclass(frozen=True)
class CsvArchive(Source):
    """CSV files archived as a table of ``source_file``, ``line_id`` and ``line``.

    Each line is one record. Only the schema's columns are read; the rest remain in the archive.
    """

    lines: DataFrame
    name: str

    @property
    def label(self) -> str:
        return self.name

    def availability(self) -> DataFrame:
        return _mark_all_present(self.lines.select("source_file").distinct())

    def read(self, schema: StructType, taken: Collection[str] = ()) -> Delivery:
        return csv_delivery(CsvLines(self.lines, schema))


@dataclass(frozen=True)
class ParquetExport(Source):
    """A table that another system has exported as Parquet.

    Its rows have no ingestion order, so the dataset's ``recency`` must name columns of the table.
    """

    spark: SparkSession
    path: str

    @property
    def label(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def availability(self) -> DataFrame:
        exists = files.exists(self.spark, self.path)
        return create_literal_df(
            self.spark, [(self.label, exists)], _AVAILABILITY_SCHEMA
        )

    def read(self, schema: StructType, taken: Collection[str] = ()) -> Delivery:
        typed_cols = (col(field.name).cast(field.dataType) for field in schema)
        source_file = lit(self.label).alias(SOURCE_FILE)
        return Delivery(
            read_parquet(self.spark, self.path).select(*typed_cols, source_file)
        )


def _mark_all_present(files_df: DataFrame) -> DataFrame:
    return files_df.select("source_file", lit(True).alias("source_exists"))
